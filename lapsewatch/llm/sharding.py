"""Uniform shuffle of a table into shards of exact size.

Rows are dealt from source groups to target blocks.  The number of rows that
each group sends to each block, the communication matrix, is drawn from the
multivariate hypergeometric law, which is the law of a uniformly random
permutation of all rows.  Each group is then permuted on its own and cut by its
row of the matrix, the rows are exchanged, and each block is permuted again.
No step sees more than a group or a block, yet every permutation of the whole
table is equally likely and every shard's size is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
SEED = 20240601
GROUP_ROWS = 20_000  # rows of a source group, until there are MOST_GROUPS
MOST_GROUPS = 1000  # sides of the matrix at most: 8 MB in all


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, out of ``good + bad``, for any size.

    The probabilities around the mode follow from the ratio of neighbours; 12
    standard deviations on both sides hold all that doubles can tell from zero.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = (drawn + 1) * (good + 1) // (total + 2)
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1))) ** 0.5
    first, last = max(low, int(mode - 12 * spread - 12)), min(high, int(mode + 12 * spread + 12))
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.cumsum(np.exp(weights - weights.max()))
    return first + int(np.searchsorted(share, rng.random() * share[-1], side="right"))


def communication_matrix(groups: list[int], blocks: list[int], seed: int) -> np.ndarray:
    """Rows that each group sends to each block; sums match both lists exactly."""
    rng = np.random.default_rng(seed)
    room, matrix = list(blocks), np.zeros((len(groups), len(blocks)), np.int64)
    for g, rows in enumerate(groups):
        rest = sum(room)
        for b, free in enumerate(room):
            rest -= free
            matrix[g, b] = sent = hypergeometric(rng, free, rest, rows)
            rows -= sent
            room[b] -= sent
    return matrix


def _cuts(total: int, parts: int) -> list[int]:
    """Sizes of ``parts`` parts of ``total``, at most one apart."""
    return [(i + 1) * total // parts - i * total // parts for i in range(parts)]


def shuffled_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard from 0.

    Shard sizes differ by at most one.  The order comes from hashes of whole
    rows, so that a repeated task deals the same rows alike; equal rows are
    interchangeable.  Columns named shard or slot are replaced.  An empty table
    stays empty; nulls are ordinary values.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    values = [F.col(f"`{c}`") for c in rows.columns]
    key = F.xxhash64(F.lit(seed), *values)
    names = {n: f"_{n}_{seed}" for n in ("group", "order", "place", "block")}
    total = rows.count()
    groups = max(1, min(MOST_GROUPS, -(-total // GROUP_ROWS)))
    dealt = rows.withColumn(names["order"], key).withColumn(
        names["group"], F.pmod(F.xxhash64(names["order"]), F.lit(groups)).cast("int"))
    sizes = dict(dealt.groupBy(names["group"]).count().collect())
    sizes = [sizes.get(g, 0) for g in range(groups)]
    per_shard = max(1, min(MOST_GROUPS // shards, -(-total // (GROUP_ROWS * shards))))
    cuts = [_cuts(n, per_shard) for n in _cuts(total, shards)]
    blocks = [n for shard in cuts for n in shard]
    sent = communication_matrix(sizes, blocks, seed)
    # One ascending list of the last place of each (group, block), counted over all groups.
    ends = np.cumsum(sent.ravel())
    starts = np.cumsum([0, *sizes])[:-1]

    @F.pandas_udf("int")
    def target(group: pd.Series, place: pd.Series) -> pd.Series:
        at = np.searchsorted(ends, starts[group.to_numpy()] + place.to_numpy(), side="left")
        return pd.Series((at % len(blocks)).astype("int32"))

    within = Window.partitionBy(names["group"]).orderBy(names["order"], *_sortable(rows))
    sent_rows = (dealt.withColumn(names["place"], F.row_number().over(within))
                 .withColumn(names["block"], target(names["group"], names["place"])))
    again = F.xxhash64(F.lit(seed + 1), names["order"], names["place"])
    arrived = Window.partitionBy(names["block"]).orderBy(again, names["group"], names["place"])
    first = [sum(shard[:i]) for shard in cuts for i in range(per_shard)]
    start = F.element_at(F.array(*[F.lit(n).cast("long") for n in first]),
                         F.col(names["block"]) + 1)
    return (sent_rows.withColumn("slot", F.row_number().over(arrived) - 1 + start)
            .withColumn("shard", F.floor(F.col(names["block"]) / per_shard).cast("int"))
            .select(*values, "shard", "slot"))


def _sortable(rows: DataFrame) -> list:
    """Columns that break ties between equal hashes of different rows."""
    return [F.col(f"`{f.name}`") for f in rows.schema.fields
            if f.dataType.typeName() not in ("map", "variant", "array", "struct")]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for training jobs that read shards in order.

    A document's size is its text's UTF-8 bytes plus one; a null text has none,
    and the checksum of no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffled_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
