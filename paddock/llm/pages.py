"""Main text of web pages by repeated passages within a host.

A page becomes a stream of words in blocks, each block marked as main text, as
template (menus, footers, adverts and the like, by their element or class) or as
neither.  A passage that recurs on a tenth of a host's pages is boilerplate where a
page doesn't say what its main text is.  Marked main text may quote and repeat
others, so there it takes a passage that nearly all pages carry.  Only pages that
otherwise differ count: those with half of their text or more outside such passages,
so that versions of one article keep what they share.  Blocks covered by boilerplate
go, and what is unique remains.

A large host's pages are dealt to parts.  The streams of a part are laid end to end
and their suffixes sorted, which brings equal passages together.  What recurs on a
tenth of all pages does so in one part at least; these passages are then counted in
all parts of the host, so how its pages are dealt doesn't matter.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.decontamination import suffix_array
from paddock.llm.words import mix

MAIN, PLAIN, TEMPLATE = 2, 1, 0
PASSAGE_WORDS = 8
PAGES_TOGETHER = 512
# Boilerplate is on one page in ten and on so many at least; inside marked main text, on nine in ten and on so many.
LEAST_PAGES, LEAST_MAIN_PAGES = 5, 10

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Of the words' hashes: a random number for each byte, and an odd base with its inverse modulo 2**64.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SILENT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|head|title)\b"
                     r"[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>")
_LABELS = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_TEMPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
# In a label with one of these, the other words say what stands beside the element.
_BESIDE_WORDS = {"has", "with", "no", "without"}
_TEMPLATE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion",
    "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}


@functools.lru_cache(maxsize=10_000)
def _named(label: str) -> str:
    """What a class, id, role or label names: a "comment", another template ("label") or nothing of the kind."""
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()))
    if not _BESIDE_WORDS.isdisjoint(words):
        return ""
    return "comment" if not _COMMENT_WORDS.isdisjoint(words) else "label" if not _TEMPLATE_WORDS.isdisjoint(words) else ""


def _why_template(tag: str, attributes: str, in_main: bool) -> str:
    """What makes an element a template: "comment", its "tag" or its "label"; empty if nothing does."""
    if tag in ("html", "body"):
        return ""
    labels = _LABELS.findall(attributes) if "=" in attributes else ()
    found = {_named(x) for label in labels for x in label.strip("\"'").split()}
    if "comment" in found:
        return "comment"
    if tag in _TEMPLATE_TAGS or tag == "header" and not in_main:
        return "tag"
    return "label" if "label" in found and tag not in ("article", "main") else ""


def page_blocks(source: str | None) -> tuple[list[str], list[int]]:
    """The page's visible text blocks in order, and the kind of each.

    Character references are decoded and white space within a block is one space.
    Where no main text is marked and an element that only its label makes a template
    holds most of the page's prose, the label names the page's layout, and the text
    counts as plain.
    """
    texts, kinds, parts = [], [], []
    hinted: dict[int, list[int]] = {}  # the blocks of each element that only its label makes a template
    main = elements = 0
    hidden: tuple[str, int, str] | None = None  # the template element around, how deep its name is nested, and why it is one

    def close():
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                if hidden and hidden[2] == "label":
                    hinted.setdefault(elements, []).append(len(texts))
                texts.append(text)
                kinds.append(TEMPLATE if hidden else MAIN if main else PLAIN)
            parts.clear()

    at, source = 0, _SILENT.sub("", source or "")
    for found in _TAG.finditer(source):
        if found.start() > at:
            parts.append(source[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        ends, tag, attributes = found[1], found[2].lower(), found[3]
        # Within a template only comments still matter, as an article there may be one.
        why = "" if ends or tag in _EMPTY else _why_template(tag, attributes, main > 0)
        if hidden and (why != "comment" or tag not in ("article", "main")):
            why = ""
        if tag not in _INLINE or why:
            close()
        if why and not hidden:
            hidden, elements = (tag, 1, why), elements + 1
        elif hidden:
            if tag == hidden[0]:
                depth = hidden[1] + (-1 if ends else 1)
                close()
                hidden = (tag, depth, hidden[2]) if depth else None
                continue
            if tag in ("article", "main") and not ends and not main and not why and hidden[2] != "comment":
                hidden = None  # an element that was never closed can't hold the main text
        if tag in ("article", "main") and not hidden:
            main = max(0, main + (-1 if ends else 1))
    parts.append(source[at:])
    close()
    if hinted and MAIN not in kinds:
        prose = lambda blocks: sum(n for i in blocks if (n := texts[i].count(" ") + 1) >= 10)
        largest = max(hinted.values(), key=prose)
        if prose(largest) >= max(50, 1 + prose(i for i, k in enumerate(kinds) if k == PLAIN)):
            kinds = [PLAIN if i in set(largest) else k for i, k in enumerate(kinds)]
    return texts, kinds


def _passages(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the passage at each start."""
    count = max(0, len(words) - PASSAGE_WORDS + 1)
    total = np.zeros(count, np.uint64)
    for i in range(PASSAGE_WORDS):
        total = total * _FACTOR + words[i:i + count]
    return mix(total[starts]).view(np.int64)


def _among(passages: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which passages are among the known ones, which are sorted."""
    if not len(known):
        return np.zeros(len(passages), bool)
    return known[np.minimum(np.searchsorted(known, passages), len(known) - 1)] == passages


@dataclass
class Page:
    """The words of a page's blocks, and which of them belong to its own text."""

    own: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    is_own: np.ndarray
    main: bool

    def starts(self) -> np.ndarray:
        """Of the passages that hold any word of the page's own text."""
        before = np.concatenate([[0], np.cumsum(self.is_own)])
        return np.flatnonzero(before[PASSAGE_WORDS:] > before[:-PASSAGE_WORDS])

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """For each word: whether one of these passages covers it."""
        change = np.zeros(len(self.words) + 1, int)
        change[starts] += 1
        change[starts + PASSAGE_WORDS] -= 1
        return np.cumsum(change[:-1]) > 0


def _own(kinds: list[int]) -> list[int]:
    kind = MAIN if MAIN in kinds else PLAIN
    return [i for i, k in enumerate(kinds) if k == kind]


def word_hashes(blocks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the blocks in a row, and how many words each block has.

    Blocks aren't empty, and one space stands between two words.  A word's hash is
    a polynomial in its bytes, read off running sums over all of them.
    """
    size = np.asarray(pc.binary_length(blocks)).astype(np.int64)
    text = np.frombuffer("".join(blocks.to_pylist()).encode("utf-8", "replace"), np.uint8)
    ends = np.cumsum(size)
    spaces = np.flatnonzero(text == 32)
    begin, stop = np.sort(np.append(spaces + 1, ends - size)), np.sort(np.append(spaces, ends))
    terms = _BYTES[text] * np.multiply.accumulate(np.full(len(text), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    shift = np.multiply.accumulate(np.full(len(text), _INVERSE))
    hashes = mix((sums[stop] - sums[begin]) * shift[begin]) if len(text) else np.zeros(0, np.uint64)
    return hashes, np.diff(np.searchsorted(begin, ends), prepend=0)


def _pages(table: pa.Table) -> Iterator[Page]:
    lists, kinds = table["texts"].combine_chunks(), table["kinds"].combine_chunks().flatten().to_numpy()
    hashes, counts = word_hashes(lists.flatten())
    blocks = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    ends = np.concatenate([[0], np.cumsum(counts)])
    for low, high in zip(blocks[:-1], blocks[1:]):
        is_main = kinds[low:high] == MAIN
        is_own = is_main if (main := bool(is_main.any())) else kinds[low:high] == PLAIN
        yield Page(np.flatnonzero(is_own), ends[low + 1:high + 1] - ends[low], hashes[ends[low]:ends[high]],
                   np.repeat(is_own, counts[low:high]), main)


def _recurring() -> Callable[[pa.Table], pa.Table]:
    """Passages on one in ten of a part's pages."""
    def run(table: pa.Table) -> pa.Table:
        least = LEAST_PAGES if table["parts"][0].as_py() == 1 else 1
        found = np.zeros(0, np.int64)
        if table.num_rows >= least:
            pages = list(_pages(table))
            lengths = np.array([len(p.words) + 1 for p in pages])
            words = np.concatenate([np.append(p.words, np.uint64(i)) for i, p in enumerate(pages)])  # a page's end is like no other
            numbers = np.unique(words, return_inverse=True)[1] + 1
            starts = np.concatenate([p.starts() + at for p, at in zip(pages, np.cumsum(lengths) - lengths)])
            page = np.repeat(np.arange(len(pages)), lengths)[starts]
            ranks = suffix_array(numbers, PASSAGE_WORDS)[1][starts]
            count = np.bincount(np.unique(ranks * len(pages) + page) // len(pages), minlength=len(words) + 1)
            often = (count[ranks] >= least) & (10 * count[ranks] >= len(pages))
            found = np.unique(_passages(words, starts[often]))
        return pa.table({"host": pa.array([table["host"][0].as_py()] * len(found), pa.string()), "passage": found})
    return run


def _counted(differing: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """On how many of a part's pages each known passage is; of those that otherwise differ, if asked."""
    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)]
        if known.num_rows and table.num_rows:
            wanted = np.sort(known["passage"].to_numpy())
            for page in _pages(table):
                starts = page.starts()
                passages = _passages(page.words, starts)
                hit = _among(passages, wanted)
                if hit.any() and (not differing or 2 * (page.covered(starts[hit]) & page.is_own).sum() <= page.is_own.sum()):
                    found.append(np.unique(passages[hit]))
        passages, counts = np.unique(np.concatenate(found), return_counts=True)
        host = known["host"][0].as_py() if known.num_rows else ""
        return pa.table({"host": pa.array([host] * len(passages), pa.string()), "passage": passages, "n": counts})
    return run


def _extracted() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The pages' own text without the blocks that boilerplate covers."""
    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        texts, kinds = table["texts"].to_pylist(), table["kinds"].to_pylist()
        own = list(map(_own, kinds))
        if known.num_rows and table.num_rows:
            passages = known["passage"].to_numpy()
            in_main, passages = np.sort(passages[known["in_main"].to_numpy()]), np.sort(passages)
            for row, page in enumerate(_pages(table)):
                wanted = in_main if page.main else passages
                if len(wanted) and (hit := _among(_passages(page.words, starts := page.starts()), wanted)).any():
                    covered = page.covered(starts[hit])
                    unique = [i for i in page.own if not covered[page.ends[i - 1] if i else 0:page.ends[i]].all()]
                    # A page of which nothing is unique is a copy of another, not a template.
                    own[row] = unique or own[row]
        found = [" ".join(t[i] for i in kept) for t, kept in zip(texts, own)]
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(found, pa.string()),
                         "n_chars": pa.array([len(t) for t in found], pa.int64())})
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, kinds = zip(*map(page_blocks, batch.column("html").to_pylist())) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "part", "parts")),
             pa.array(texts, pa.list_(pa.string())), pa.array(kinds, pa.list_(pa.int32()))],
            ["page_id", "url", "host", "part", "parts", "texts", "kinds"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of the main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by one space.  A null or empty page, or one without main
    text, has an empty text.  Pages without a url are compared with each other.
    Repeated rows get a row each; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    sizes = rows.groupBy("host").agg(F.count("*").alias("pages"))
    large = (sizes.where(F.col("pages") > 2 * PAGES_TOGETHER)
             .select("host", F.floor(F.col("pages") / PAGES_TOGETHER).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("page_id", "url"), parts).cast("int")
    blocks = (rows.join(F.broadcast(large), "host", "left")
              .select("page_id", "url", "host", part.alias("part"), parts.alias("parts"), "html")
              .mapInArrow(_blocks, "page_id long, url string, host string, part int, parts int, texts array<string>, kinds array<int>"))

    def with_known(known: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Each part of a host together with the host's known passages."""
        sent = (known.join(F.broadcast(large), "host", "left")
                .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts"))
        return blocks.groupBy("host", "part").cogroup(sent.groupBy("host", "part")).applyInArrow(run, schema)

    def often(known: DataFrame, differing: bool) -> DataFrame:
        counts = (with_known(known, _counted(differing), "host string, passage long, n long")
                  .groupBy("host", "passage").agg(F.sum("n").alias("n")))
        return counts.join(sizes, "host").where((F.col("n") >= LEAST_PAGES) & (F.col("n") * 10 >= F.col("pages")))

    recurring = blocks.groupBy("host", "part").applyInArrow(_recurring(), "host string, passage long").distinct()
    in_main = (F.col("n") >= LEAST_MAIN_PAGES) & (F.col("n") * 10 >= F.col("pages") * 9)
    boilerplate = (often(often(recurring, False).select("host", "passage"), True)
                   .select("host", "passage", in_main.alias("in_main")))
    return with_known(boilerplate, _extracted(), "page_id long, url string, text string, n_chars long")
