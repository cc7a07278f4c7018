"""Queries over a folder of Parquet tables; each applies one operator to a whole table.

They take ``(spark, root)`` and return the operator's decisions or digests of
its output, one row per document unless said otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    bpe,
    collocations,
    exact_copies,
    licenses,
    line_copies,
    manifest,
    mixing,
    near_copies,
    pseudonyms,
    quality_model,
    quality_rules,
    secrets,
    suffix_tree,
)
from logweave.sources.tables import read_table


# A document is predicted to be good from this score on.
LEAST_SCORE = 0.3


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of each document and digests of its ids and of the decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ids = bpe.encode_documents(docs, rank_file()).select("doc_id", "token_ids")
    return bpe.decode_documents(ids, rank_file()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal values replaced, and how many were.

    ``spark.logweave.pseudonymKey`` sets the key; without it, pseudonyms
    agree within one run only.
    """
    key = spark.conf.get("spark.logweave.pseudonymKey", None)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    new = pseudonyms.pseudonymise_documents(docs, key.encode() if key else None)
    return new.select("doc_id", "text", F.size("personal").cast("long").alias("n_replaced"), "personal")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names, in exact phrases and in altered notices."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs)
    return found.select("doc_id", "licenses.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of each document by the quality rules."""
    return quality_rules.apply_quality_rules(read_table(spark, root, "documents"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_copies.find_copies(read_table(spark, root, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is held out from learning: one in five, by its id's checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_quality(docs: DataFrame, root: str) -> quality_model.RuleModel:
    """The rule ensemble learnt from those of ``docs`` that are labelled and not held out."""
    labels = read_table(docs.sparkSession, root, "labels").where(~held_out(F.col("doc_id")))
    return quality_model.fit_rules(quality_model.labelled_sample(docs, labels), label="label")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, 1 predicted from 0.3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(docs, learned_quality(docs, root))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, their digest, and all spans as text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_models(secrets.samples_of(docs)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in secrets.FORMS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in a mix that lifts small sources: order by slot, then place."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "slot", "place")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word sequences in common."""
    return near_copies.group_near_copies(read_table(spark, root, "documents"), ngram=3, similar=90, of=100)


def repeated_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the lines (from 0) that an earlier document or line has, save for one word."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = line_copies.repeated_lines(docs)
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("numbers", F.array().cast("array<int>")).alias("repeated_lines"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 closest-knit phrases of two to four words in each language."""
    return collocations.collocations(read_table(spark, root, "documents").select("lang", "text"))


def row_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proves each document against the manifest of the table, after some were tampered with.

    The tampered rows, about one in seven by the checksum of their id, claim one
    character more than the manifest was built with.
    """
    docs = read_table(spark, root, "documents")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    longer = F.col("n_chars").cast("decimal(20,0)") + 1
    digest = manifest.row_digest([F.col(c) for c in values])
    tampered = manifest.row_digest([longer if c == "n_chars" else F.col(c) for c in values])
    claim = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.unhex(tampered))
    rows = docs.select("doc_id", "lang", F.unhex(digest).alias("digest"), claim.alias("claim"))
    built = manifest.build_manifest(rows, "lang", ["doc_id"])
    return built.prove("claim").select(
        "doc_id",
        F.lower(F.hex("digest")).alias("leaf"),
        "subroot",
        F.lit(built.root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(built.root)).alias("verified"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document by a suffix tree learnt from six in seven of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    tree = suffix_tree.fit_suffix_tree(docs.where(~held_out))
    return suffix_tree.score_texts(docs, tree, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
