"""Main text of pages: on stored pages against their article element, and on pages made up for the test."""
import html
import random
import re

import pyarrow as pa

from paddock.llm.pages import MAIN, PLAIN, extract_pages, page_blocks, word_hashes
from paddock.llm.queries import page_texts


def test_stored_pages(spark, data_root):
    found = {r.page_id: r for r in page_texts(spark, f"{data_root}/sf0.1").collect()}
    rows = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").collect()
    assert len(found) == len(rows)
    for r in rows:
        article = re.sub(r"</?(p|h1|br)>", " ", r.html.split("<article>")[1].split("</article>")[0])
        expected = " ".join(html.unescape(re.sub(r"<[^>]*>", "", article)).split())
        assert (found[r.page_id].text, found[r.page_id].n_chars) == (expected, len(expected))


def test_blocks():
    texts, _ = page_blocks("<p>a<b>b</b>&amp;&nbsp;c\n d<br>e<p>f<script>x<p></script>g<!-- h --><div>1 &lt; 2</div>")
    assert texts == ["ab& c d", "e", "fg", "1 < 2"]
    assert page_blocks(None) == page_blocks("<p> </p>") == ([], [])


PROSE = "The article has many words of its own " * 8


def main_text(source):
    texts, kinds = page_blocks(source)
    return " ".join(t for t, k in zip(texts, kinds) if k == (MAIN if MAIN in kinds else PLAIN))


def test_labels_that_name_the_layout():
    prose = PROSE.strip()
    assert main_text(f'<div class="content has-sidebar"><p>{PROSE}</p></div><footer>imprint</footer>') == prose
    assert main_text(f'<div class="sidebar-right"><p>{PROSE}</p></div><footer>imprint</footer>') == prose
    assert main_text(f'<div class="sidebar"><li>a</li><li>b</li></div><div>{PROSE}</div>') == prose
    assert main_text('<div class="menu"><li>a b</li><li>c d</li><li>e f</li></div><div>short text</div>') == "short text"


def test_reader_comments_go():
    article = f"<article><p>{PROSE}</p></article>"
    comment = '<article class="comment-body"><p>Well said.</p></article>'
    for source in (f'{article}<div id="comments">{comment}{comment}</div>', f'{comment}{article}',
                   f'<main>{article}<section class="user-comments"><div>{comment}</div> Me too</section></main>'):
        assert main_text(source) == PROSE.strip()
    assert main_text(f'<body class="comments-open"><p>{PROSE}</p>') == PROSE.strip()


def test_markup_inside_words_adds_no_space():
    assert main_text("<p>5<!-- -->% of <b>it</b><script>x</script>s</p>") == "5% of its"


def test_words_are_equal_where_their_hashes_are():
    texts = ["a b ab ba", "b", "été e te", "a" * 3000 + " ab a", "ab"]
    hashes, counts = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [w for t in texts for w in t.split(" ")]
    assert counts.tolist() == [len(t.split(" ")) for t in texts] and len(set(zip(words, hashes.tolist()))) == len(set(hashes.tolist())) == len(set(words))


def test_repeated_passages_equal_a_plain_count(spark):
    # Made-up pages without marked main text, in which some lines are on a tenth of the pages or more.
    rng = random.Random(9)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared = [line(9) for _ in range(12)]
    pages = [[line(60), *(s for i, s in enumerate(shared) if rng.random() < i / 40), line(30)] for _ in range(80)]
    rows = [(i, f"http://c.example/{i}", "".join(f"<p>{x}</p>" for x in p)) for i, p in enumerate(pages)]
    often = {s for s in shared if sum(s in p for p in pages) >= 8}
    assert 2 < len(often) < 10
    found = extract_pages(spark.createDataFrame(rows * 2, "page_id long, url string, html string")).collect()
    assert len(found) == 160  # repeated rows get a row each
    assert {r.page_id: r.text for r in found} == {i: " ".join(x for x in p if x not in often) for i, p in enumerate(pages)}


def test_notice_in_every_article(spark):
    rng = random.Random(2)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    notice, own = line(15), [line(25) for _ in range(12)]
    rows = [(i, "http://n.example/%d" % i, f"<article><p>{text}</p><p>{notice}</p></article>") for i, text in enumerate(own)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(own))


def test_templates_without_article_element(spark):
    rng = random.Random(1)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    disclaimer, quoted = line(12), line(20)
    rows, expected = [], {}
    for i in range(8):
        own = [line(30), line(4)]
        rows.append((i, "http://h.example/%d" % i, f"<div class='top-nav'>{line(3)}</div><div><p>{own[0]}<p>{own[1]}</div>"
                     f"<div>{disclaimer}</div><div id=comments><div>{line(9)}</div></div>"))
        expected[i] = " ".join(own)
    for i in (8, 9):  # a passage that two articles share is no template
        own = line(9)
        rows.append((i, "http://h.example/%d" % i, f"<body><header>{line(5)}</header><main><p>{quoted}</p><p>{own}"
                     f"<aside>{line(4)}</aside></main><footer>{line(9)}"))
        expected[i] = f"{quoted} {own}"
    rows += [(10, None, None), (11, "http://h.example", ""), (None, "x", "<p>a")]
    expected |= {10: "", 11: "", None: "a"}
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    assert {r.page_id: r.text for r in extract_pages(table).collect()} == expected
    assert extract_pages(table.where("false")).count() == 0


def test_versions_and_quotes_without_article_element(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shared, quoted = [line(30) for _ in range(4)], line(20)
    texts = [[*shared[:2], line(25), *shared[2:]] for _ in range(6)]
    rows = [(i, f"http://{'two' if i < 2 else 'more'}.example/{i}", t) for i, t in enumerate(texts)]
    rows += [(i, f"http://quotes.example/{i}", [line(40), quoted]) for i in (10, 11)]
    table = spark.createDataFrame([(i, u, "".join(f"<p>{x}</p>" for x in t)) for i, u, t in rows], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(table).collect()} == {i: " ".join(t) for i, _, t in rows}


def test_notice_on_large_host(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.pages.PAGES_TOGETHER", 20)
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    notice, rare, own = line(12), line(12), [line(40) for _ in range(300)]
    # One notice is on a tenth of the pages, the other on fewer.
    more = lambda i: notice if i % 10 == 0 else rare if i % 15 == 1 else line(10)
    rows = [(i, f"http://large.example/{i}", text, more(i)) for i, text in enumerate(own)]
    table = spark.createDataFrame([(i, u, f"<p>{a}</p><p>{b}</p>") for i, u, a, b in rows], "page_id long, url string, html string")
    expected = {i: a if b == notice else f"{a} {b}" for i, _, a, b in rows}
    assert {r.page_id: r.text for r in extract_pages(table).collect()} == expected
