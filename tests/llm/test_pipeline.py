"""The corpus pipeline on the smallest stored tables."""

from __future__ import annotations

import os

import corpus_pipeline
from ledgerlens.model import read_table


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] >= sizes[4] > 0
    assert len(set(r.doc_id for r in docs.select("doc_id").collect())) <= sizes[4]


def test_run_gives_the_mix(spark, data_root):
    mixed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert mixed.count() > 0
