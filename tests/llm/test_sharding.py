"""Exact sizes, gapless slots and the law of the matrix."""

from collections import Counter

import numpy as np

from lapsewatch.llm import sharding
from lapsewatch.llm.sharding import communication_matrix, document_shards, hypergeometric, shuffled_shards
from tests.conftest import data_dir


def test_matrix_keeps_both_sums():
    groups, blocks = [0, 7, 1000, 3], [505, 1, 0, 504]
    matrix = communication_matrix(groups, blocks, 1)
    assert matrix.sum(axis=1).tolist() == groups and matrix.sum(axis=0).tolist() == blocks


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(2)
    own = np.array([hypergeometric(rng, 30, 50, 20) for _ in range(20_000)])
    known = rng.hypergeometric(30, 50, 20, 20_000)
    for k in range(3, 13):
        assert abs((own == k).mean() - (known == k).mean()) < 0.015
    huge = hypergeometric(rng, 4 * 10**10, 6 * 10**10, 10**9)
    assert abs(huge - 4 * 10**8) < 10**6


def test_every_row_once_with_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP_ROWS", 10)
    rows = spark.range(1003).selectExpr("id", "'x' AS shard", "CAST(NULL AS STRING) AS empty")
    out = shuffled_shards(rows).collect()
    assert sorted(r.id for r in out) == list(range(1003))
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    first = [r.id for r in out if r.shard == 0]
    assert 350 < np.mean(first) < 650
    assert sorted(out) == sorted(shuffled_shards(rows.repartition(5)).collect())


def test_repeated_rows_and_small_tables(spark):
    rows = spark.createDataFrame([(1, None)] * 5, "doc_id long, text string")
    out = shuffled_shards(rows).collect()
    assert len(out) == 5 and len({(r.shard, r.slot) for r in out}) == 5
    assert shuffled_shards(rows.limit(0)).count() == 0


def test_document_sizes(spark):
    out = document_shards(spark, data_dir("odd"))
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    assert out.count() == docs.count()
    empty = out.join(docs.where("text IS NULL"), "doc_id").select("size", "text_crc32").distinct()
    assert [tuple(r) for r in empty.collect()] == [(1, 0)]
