"""The corpus jobs over whole tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.alignment import align_tokenizers
from paddock.llm.decontamination import benchmark_overlaps
from paddock.llm.hard_negatives import hard_negatives
from paddock.llm.language import fit_languages, identify_languages
from paddock.llm.mixing import mix_sources
from paddock.llm.near_dedup import near_duplicates
from paddock.llm.nearest import nearest_neighbours
from paddock.llm.packing import pack_documents
from paddock.llm.pages import extract_pages
from paddock.llm.pitman_yor import score_texts
from paddock.llm.similar_vectors import similar_vectors
from paddock.llm.token_counts import count_tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on three-word shingles at a similarity of 0.85."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of ``documents`` with sources weighted by their size to the power of 0.7."""
    return mix_sources(_table(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens, by the tokenizer in $TOKENIZER_DIR."""
    return pack_documents(_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three of four folds of the labelled rows."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece counts of ``documents``, by the vocabulary in $TOKENIZER_DIR."""
    return count_tokens(_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of ``embeddings`` within each label at a cosine of 0.93."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), least=0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_pages(_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of ``documents``, learned from six of seven folds."""
    return score_texts(_table(spark, data_dir, "documents"), held_out=_fold(7) == 2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items of ``benchmark`` occur in each row of ``documents``, by ten words in a row, and how many words they cover."""
    found = benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``, on components in whole 256ths.

    Every seventh row takes the next label first, as labels in real use hold errors.
    """
    finite = lambda x: F.abs(x) < float("inf")
    rows = _table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(F.col("embedding").cast("array<double>"),
                    lambda x: F.when(finite(x), F.floor(x * 256).cast("double")).otherwise(x)).alias("embedding"))
    found = hard_negatives(rows, F.col("vec_id") % 100 == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers in $TOKENIZER_DIR meet in each row of ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))[0]
