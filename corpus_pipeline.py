"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written
before the next one starts:

1. language: documents whose text is in none of the corpus's languages go;
2. near duplicates: one document of each group of similar ones stays;
3. mixing: documents are repeated or left out so that sources take part by weight;
4. packing: what remains is cut and packed into sequences of 2048 tokens.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.groups import stage
from paddock.llm.language import fit_languages, identify_languages
from paddock.llm.mixing import mix_sources
from paddock.llm.near_dedup import near_duplicates
from paddock.llm.packing import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that language identification rejects; a null doc_id is judged like any other."""
    return identify_languages(docs, fit_languages(docs)).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group that shares at least 0.8 of its five-word shingles.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources take part by their size to the power of 0.7."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
