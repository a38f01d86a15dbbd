"""Step outputs that commit once, for jobs that resume after a stop.

A multi-step job (a day-by-day backfill, a stream's micro-batches) writes
each step's output under its own name.  A step is done when its write has
committed, shown by a marker file (Spark's ``_SUCCESS`` by default).  A
write cut off by a stop leaves a folder without the marker; it is left in
place and the next attempt takes a new name (``<name>_retry<k>``), so no
step ever deletes or overwrites a path.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def attempts(base: str, name: str) -> Iterator[str]:
    yield f"{base}/{name}.parquet"
    k = 1
    while True:
        yield f"{base}/{name}_retry{k}.parquet"
        k += 1


def committed(spark: SparkSession, base: str, name: str,
              marker: str = "_SUCCESS") -> str | None:
    """The committed attempt of step ``name``, or None."""
    for path in attempts(base, name):
        if not exists(spark, path):
            return None
        if exists(spark, f"{path}/{marker}"):
            return path
    return None


def fresh(spark: SparkSession, base: str, name: str) -> str:
    """The next unused attempt path of step ``name``."""
    for path in attempts(base, name):
        if not exists(spark, path):
            return path
    raise AssertionError("unreachable")


def committed_steps(spark: SparkSession, base: str, prefix: str,
                    marker: str = "_SUCCESS") -> list[str]:
    """Committed attempts of every step under ``base`` starting with ``prefix``,
    in step-name order."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return []
    names = sorted({st.getPath().getName().split("_retry")[0].removesuffix(".parquet")
                    for st in fs.listStatus(root)
                    if st.getPath().getName().startswith(prefix)})
    found = [committed(spark, base, n, marker) for n in names]
    return [p for p in found if p]
