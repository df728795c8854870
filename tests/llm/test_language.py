"""Held-out accuracy of language identification, and odd rows."""
from pyspark.sql import functions as F

from paddock.llm.language import fit_languages, identify_languages
from paddock.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", 5), (2, "der Hund und die Katze", "de", 6), (3, None, "en", 7),
         (4, "123 !?", "de", 8), (None, "the dog", None, 9), (1, "the cat and the dog", "en", 5)],
        "doc_id long, text string, lang string, score int")
    found = identify_languages(docs, fit_languages(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "accepted"]
    got = {r.text: (r.lang_pred, r.accepted) for r in found.collect()}
    assert found.count() == 6
    assert got[None] == got["123 !?"] == ("und", False)
    assert got["the dog"][0] == "en" and got["der Hund und die Katze"] == ("de", True)
    empty = docs.where("false")
    assert fit_languages(empty) is None and identify_languages(empty, None).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
