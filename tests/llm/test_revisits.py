"""Revisit resolution against a plain search, on crawl records made up for the test."""
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from paddock.llm.revisits import PERMITTED_HEADERS, canonical_url, resolve_revisits

RECORD = ("record_id long, url string, fetched_at timestamp, kind string, status int, "
          "headers map<string,string>, digest string, body string, outcome int")


def test_canonical_url(spark):
    same = ["http://A.example:80/p/?b=2&a=1", "https://a.example/p?a=1&utm_source=x&b=2#f", " https://a.example:443/p/?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same + ["http://a.example/P?a=1&b=2"]], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["a.example/p?a=1&b=2"] * 3 + ["a.example/P?a=1&b=2"]


def test_equals_plain_search(spark):
    rng = random.Random(3)
    day = datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        full = rng.random() < .4
        rows.append((i, rng.choice(["http://x.example/a", "https://x.example/a/", "http://y.example", None]),
                     day + timedelta(minutes=rng.randrange(600)) if rng.random() < .97 else None,
                     "response" if full else "revisit", rng.choice([200, 200, 404]) if full else 304,
                     rng.choice([{"ETag": rng.choice("ab"), "Date": str(i), "X-Own": str(i)}, {}, None]),
                     rng.choice(["d", None]), f"body{i}" if full else None, 0))
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, RECORD)).collect()}
    site = lambda u: u and u.split("//")[1].rstrip("/")
    lower = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    assert set(found) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, _, headers, digest, _, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and r[4] == 200 and url and at and r[2]
                   and site(r[1]) == site(url) and r[2] < at]
        got, own = found[i], lower(headers)
        if not earlier:
            assert (got.outcome, got.response_id, got.body, got.headers) == ("missing", None, None, own)
            continue
        last = max(earlier, key=lambda r: (r[2], r[0]))
        kept = lower(last[5])
        agrees = digest in (None, last[6]) and own.get("etag") in (None, kept.get("etag"))
        assert got.response_id == last[0] and got.outcome == ("resolved" if agrees else "changed")
        if agrees:
            assert got.body == last[7]
            assert got.headers == kept | {k: v for k, v in own.items() if k in PERMITTED_HEADERS}


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], RECORD)).count() == 0
