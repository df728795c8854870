"""Language identification by nearest centroid.

A text is the normalised TF-IDF vector of its letters' byte n-grams (one to
three, hashed).  Each language has several centroids, clustered from a bounded
sample of labelled texts; the nearest centroid by cosine names the language.
A text much farther from it than the centroid's own sample is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 1 << 13
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Occurrences of each hashed n-gram in the whole text; None for a text without letters."""
    if not text or not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer((" " + _NOT_LETTERS.sub(" ", text.lower()) + " ").encode("utf-8", "replace"), np.uint8)
    a = raw.astype(np.uint32)
    pairs = a[:-1] * np.uint32(251) + a[1:]
    triples = pairs[:-1] * np.uint32(509) + a[2:]
    slots = np.concatenate([a, pairs * np.uint32(2654435761) >> np.uint32(19),
                            triples * np.uint32(2246822519) >> np.uint32(19)])
    return np.bincount(slots, minlength=SLOTS)


@dataclass
class LanguageModel:
    """Centroids (rows of unit length) with their languages and the cosine below which each rejects."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest_allowed: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = (np.log1p(counts) * self.idf).astype(np.float32)
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(turns):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, slots, counts = [], [], []
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            if (found := ngram_counts(text)) is not None:
                used = np.flatnonzero(found)
                langs.append(lang)
                slots.append(used.astype(np.int16))
                counts.append(np.minimum(found[used], 2 ** 31 - 1).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(slots, pa.list_(pa.int16())), pa.array(counts, pa.list_(pa.int32()))],
            ["lang", "slots", "counts"])


def fit_languages(labelled: DataFrame, per_language: int = 600, clusters: int = 4,
                  slack: float = 0.6) -> LanguageModel | None:
    """Fit on up to ``per_language`` rows of each non-null ``lang`` of ``labelled`` (doc_id, text, lang).

    The sample is that of the smallest hashed doc_ids.  A centroid rejects texts
    whose cosine is below ``slack`` times the lowest of its own sample.  None if
    no labelled text has a letter.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
              .select("doc_id").distinct())
    # Bounded by per_language rows of one number for each language.
    rows = (labelled.where("lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
            .select("text", "lang").mapInArrow(_sparse_counts, "lang string, slots array<short>, counts array<int>")
            .toArrow().to_pylist())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["slots"], r["counts"]))
    counts = np.zeros((len(rows), SLOTS), np.float32)
    for i, row in enumerate(rows):
        counts[i, row["slots"]] = row["counts"]
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1
    model = LanguageModel(idf.astype(np.float32), np.zeros((0, SLOTS), np.float32), [], np.zeros(0))
    vectors, langs = model.vectors(counts), np.array([r["lang"] for r in rows])
    centres = []
    for lang in sorted(set(langs)):
        found = _clusters(vectors[langs == lang], clusters)
        centres.append(found)
        model.languages += [str(lang)] * len(found)
    model.centroids = np.concatenate(centres)
    close = vectors @ model.centroids.T
    nearest = np.argmax(close, axis=1)
    lowest = np.array([close[nearest == k, k].min() if (nearest == k).any() else 1.0 for k in range(len(model.centroids))])
    model.nearest_allowed = slack * lowest
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score and accepted to every row of ``docs``, from its ``text`` alone.

    lang_pred is the nearest centroid's language and score their cosine, from 0
    to 1.  A null text, one without letters and every text without a model get
    "und", 0 and false.  accepted is false too for a text beyond its centroid's
    distance.  Columns of these names are replaced; repeated rows stay.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def judged(texts: list[str | None]) -> Iterator[tuple[str, float, bool]]:
        known = shared.value
        for start in range(0, len(texts), 256):
            counts = [ngram_counts(t) if known else None for t in texts[start:start + 256]]
            some = [c for c in counts if c is not None]
            close = iter(known.vectors(np.stack(some)) @ known.centroids.T if some else ())
            for c in counts:
                if c is None:
                    yield UNKNOWN, 0.0, False
                    continue
                k = int(np.argmax(own := next(close)))
                yield known.languages[k], min(max(float(own[k]), 0.0), 1.0), bool(own[k] >= known.nearest_allowed[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, accepted = zip(*judged(batch.column(place).to_pylist())) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], [*batch.schema.names, "lang_pred", "score", "accepted"])

    return docs.mapInArrow(run, T.StructType(
        [*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
         T.StructField("accepted", T.BooleanType())]))
