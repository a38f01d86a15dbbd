"""Token totals by source, language and tokenizer version, kept up by signed changes.

A batch of changes holds documents with a sign: +1 for an insert, -1 for a
delete, and both for a revision, the old text with -1 and the new one with +1.
Each batch is reduced to one small table of sums and committed under its name.
Totals are the sum of all committed tables, so a batch sent again changes
nothing and no batch reads what earlier ones counted.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources import commits

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VERSIONS = ("byte_bpe_50k", "byte_bpe_multi_50k")
KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def rank_files(folder: str | None = None, versions: tuple[str, ...] = VERSIONS) -> dict[str, bytes]:
    """Each version's rank file; ``folder`` defaults to TOKENIZER_DIR."""
    out = {}
    for version in versions:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken")
        with open(path, "rb") as f:
            out[version] = f.read()
    return out


def token_counts(spark: SparkSession, text: Column, files: dict[str, bytes]) -> Column:
    """Struct with the token count of ``text`` under each version; null counts as empty."""
    shared = spark.sparkContext.broadcast(files)

    @F.pandas_udf(", ".join(f"{version} long" for version in files))
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encodings = {version: tiktoken.Encoding(
            version, pat_str=SPLIT, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank
                             in map(bytes.split, ranks.splitlines())})
            for version, ranks in shared.value.items()}
        for texts in batches:
            yield pd.DataFrame({version: [len(e.encode_ordinary(t or "")) for t in texts]
                                for version, e in encodings.items()})

    return column(text)


def batch_delta(changes: DataFrame, files: dict[str, bytes]) -> DataFrame:
    """Signed sums of ``changes`` (``text, source, lang, sign``) by the rollup's keys.

    Sums are formed in each task before rows travel, so a source with most
    documents costs no more than any other.
    """
    counted = changes.select("source", "lang", "sign", token_counts(
        changes.sparkSession, changes["text"], files).alias("counts"))
    versions = F.explode(F.array(*[
        F.struct(F.lit(v).alias("tokenizer"), F.col(f"counts.{v}").alias("n")) for v in files]))
    return (counted.select("source", "lang", "sign", versions.alias("of"))
            .groupBy("source", "lang", F.col("of.tokenizer").alias("tokenizer"))
            .agg(F.sum("sign").cast("long").alias("documents"),
                 F.sum(F.col("sign") * F.col("of.n")).cast("long").alias("tokens")))


def commit_batch(changes: DataFrame, store: str, batch: str, files: dict[str, bytes]) -> bool:
    """Counts and commits ``changes`` as ``batch``; False if it was committed before."""
    spark, name = changes.sparkSession, f"batch-{batch}"
    if commits.committed(spark, store, name):
        return False
    batch_delta(changes, files).write.parquet(commits.fresh(spark, store, name))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` after all committed batches.

    Keys without documents left are gone; null sources and languages are keys
    of their own; an empty store has no rows.
    """
    paths = commits.committed_steps(spark, store, "batch-")
    deltas = (spark.read.schema(TOTALS).parquet(*paths) if paths
              else spark.createDataFrame([], TOTALS))
    return (deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"),
                                      F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
