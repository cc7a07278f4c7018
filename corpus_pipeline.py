"""Prepares a collection of documents for training a language model.

Each stage takes the documents that the one before it kept, and its result is
written to the shared checkpoint folder before the next one reads it. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, line_copies, mixing, near_copies, quality_model, queries
from logweave.session import work_path
from logweave.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, doesn't reject."""
    scored = quality_model.score_quality(docs, queries.learned_quality(docs, sf_dir), score="_score")
    return scored.where(F.col("_score") >= queries.LEAST_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those without anything of their own go."""
    left = line_copies.remove_repeated_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies (five-word sequences, 80 % in common)."""
    copies = near_copies.group_near_copies(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, sorted by their place in the mix."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's source and packed token ids, with its ``slot`` and ``place`` in the mix, sorted by these.

    Files are read in no certain order, so the mix, which depends on the documents
    alone, is worked out once more and its places stay with the rows.
    """
    return bpe.encode_documents(mixing.mix_sources(docs), queries.rank_file()).select(
        "slot", "place", "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_path(spark, "pipeline", unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
