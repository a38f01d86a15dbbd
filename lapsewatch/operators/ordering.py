"""Global positions over a total order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.session import checkpoint_root


def _tagged(ordered: DataFrame) -> DataFrame:
    """Partition id and row id of each row, materialised once.

    The row ids are only meaningful for one fixed partitioning, and the
    counts and the rows below read the frame separately; a reliable
    checkpoint (written under the session's checkpoint folder) makes both
    read the same partitions instead of re-planning the range split.
    """
    checkpoint_root(ordered.sparkSession)
    return (ordered
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def with_global_position(df: DataFrame, order_cols: list[str | Column],
                         name: str = "position", dtype: str = "int") -> DataFrame:
    """Add ``name``: 1..n along ``order_cols`` over the whole frame.

    A plain ``row_number()`` over an unpartitioned window moves every row
    into one task.  Here the frame is range-partitioned and sorted on the
    order columns, so partition ``k`` holds the ``k``-th key range in order.
    Each row's index inside its partition comes from
    ``monotonically_increasing_id`` (partition id in the upper bits, row
    index in the lower 33 bits), fixed by a checkpoint, and a running sum over the per-partition
    row counts -- one row per partition, a bounded table that is broadcast
    -- gives each partition its offset.  Rows tied on every order column
    may take either order.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = _tagged(ordered)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + index + 1).cast(dtype))
            .drop("_part", "_mid", "_off"))


def with_group_position(df: DataFrame, group_cols: list[str],
                        order_cols: list[str | Column], name: str = "position",
                        dtype: str = "int") -> DataFrame:
    """Add ``name``: 1..n within each group along ``order_cols``.

    A window partitioned by the group sends each group to one task, and one
    group -- a shared mailbox, say -- may hold a large share of the rows.
    Instead the frame is range-partitioned on (group, order) so a large
    group spans several consecutive partitions.  Every row gets its global
    index as in ``with_global_position``; the smallest global index of each
    group (an aggregate that combines on the map side) is joined back, and
    the position is the difference plus one.  Adaptive execution splits a
    skewed join partition of a hot group.
    """
    if not group_cols:
        return with_global_position(df, order_cols, name, dtype)
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = _tagged(ordered)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    indexed = (tagged.join(F.broadcast(offsets), "_part")
               .withColumn("_g", F.col("_off") + index)
               .drop("_part", "_mid", "_off"))
    firsts = indexed.groupBy(*group_cols).agg(F.min("_g").alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(group_cols)],
                           "_first")
    cond = [indexed[c].eqNullSafe(firsts[f"_key{i}"]) for i, c in enumerate(group_cols)]
    return (indexed.join(firsts, cond)
            .withColumn(name, (F.col("_g") - F.col("_first") + 1).cast(dtype))
            .select(*df.columns, name))
