"""The stages one after the other over a small table, odd rows included."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
from logweave.llm import queries


def test_stages_keep_columns_and_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).checkpoint()
        assert out.columns == docs.columns
        sizes.append(out.count())
        docs = out
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] / 2


def test_result(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    assert rows and all(len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    assert [(r.slot, r.place) for r in rows] == sorted((r.slot, r.place) for r in rows)


def test_places_survive_several_files(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).repartition(7)
    mixed = corpus_pipeline.mix(spark, docs, odd)
    want = [r.doc_id for r in mixed.collect()]
    path = os.path.join(tempfile.mkdtemp(prefix="logweave-mix-"), "docs")
    mixed.repartition(5).write.parquet(path)
    assert [r.doc_id for r in corpus_pipeline.encode(spark, spark.read.parquet(path), odd).collect()] == want


def test_queries_return_every_document(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    whole = [
        queries.token_digests, queries.quality_verdicts, queries.exact_copy_groups, queries.pseudonymised_documents,
        queries.license_labels, queries.quality_scores, queries.secret_spans, queries.source_mix, queries.near_copy_groups,
    ]
    for query in whole:
        assert len(query(spark, odd).collect()) == n, query.__name__
