"""Written intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.session import new_run_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation,
    and frames used more than once are computed once.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
