"""Removal of passages that repeat anywhere in the corpus.

Texts are cut into units at line ends and sentence ends.  Units are normalised
and hashed, and digests are grouped over all documents.  The occurrence with
the smallest (doc_id, text hash, offset) stays: rows are told apart by their id and
text, as ids may repeat.  Later ones go where neighbouring repeated
units add up to a passage, so that short common lines survive in clean texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.staging import staged

SHORTEST_PASSAGE = 25  # words
UNIT_END = re.compile(r"\n|[.!?][ \t\r]")
UNITS = ("doc_id long, text_hash long, unit int, start int, stop int, n_words int, "
         "digest long, digest_rest long")
SPANS = "doc_id long, start int, stop int, n_words int, first_doc_id long, text_hash long"
ROW = ["doc_id", "text_hash"]
DIGEST = ["digest", "digest_rest"]


def units(text: str) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Number, start, end, words and both halves of the digest of each unit with words."""
    start = number = 0
    for stop in [*(m.end() for m in UNIT_END.finditer(text)), len(text)]:
        if words := text[start:stop].lower().split():
            digest = xxhash.xxh3_128_intdigest(" ".join(words).encode())
            yield (number, start, stop, len(words), (digest >> 64) - (1 << 63),
                   (digest & (1 << 64) - 1) - (1 << 63))
            number += 1
        start = stop


def _all_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in UNITS.split(", ")]
    for docs in batches:
        rows = [(i, h, *u) for i, h, t in zip(docs.doc_id, docs.text_hash, docs.text) for u in units(t)]
        yield pd.DataFrame(rows, columns=names)


def _passages(shortest: int):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            spans = []
            for doc_id, text_hash, found in zip(docs.doc_id, docs.text_hash, docs.found):
                run = None
                for unit in [*sorted(found, key=lambda u: u["unit"]), None]:
                    if run and unit and unit["unit"] == run[0] + 1:
                        run = [unit["unit"], run[1], unit["stop"], run[3] + unit["n_words"], run[4]]
                        continue
                    if run and run[3] >= shortest:
                        spans.append((doc_id, *run[1:], text_hash))
                    run = unit and [unit[c] for c in ("unit", "start", "stop", "n_words", "first")]
            yield pd.DataFrame(spans, columns=[part.split()[0] for part in SPANS.split(", ")])

    return join


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """Spans to remove: ``doc_id, start, stop, n_words, first_doc_id, text_hash``.

    Offsets count characters of the original text; ``first_doc_id`` keeps the
    passage's first unit.  Rows without a doc_id or text have no spans.  Rows that
    share a doc_id are told apart by their text's hash; rows that repeat both are
    one document, whose spans hold for each.
    """
    texts = docs.select("doc_id", "text").dropna().withColumn("text_hash", F.xxhash64("text"))
    every = staged(texts.mapInPandas(_all_units, UNITS), "text-units")
    # Written, so that the join shuffles both sides and Spark can split a very common digest.
    place = F.struct(*ROW, "start")
    first = staged(every.groupBy(*DIGEST)
                   .agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-units")
    later = (every.join(first, DIGEST).where(place != F.col("first"))
             .select(*ROW, F.struct("unit", "start", "stop", "n_words",
                                    F.col("first.doc_id").alias("first")).alias("found")))
    return (later.groupBy(*ROW).agg(F.collect_set("found").alias("found"))
            .mapInPandas(_passages(shortest), SPANS))


def without_repeated_passages(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay."""
    # Longer than any column's name, so that no column of the documents clashes.
    key, cuts = (name + "_" * max(map(len, docs.columns)) for name in ("text_hash", "cuts"))
    spans = repeated_passages(docs, shortest).groupBy("doc_id", F.col("text_hash").alias(key)).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(cuts))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, spans):
            if text is not None and gone is not None:
                edges = [0, *(int(e) for c in gone for e in (c["start"], c["stop"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append(text)
        return pd.Series(out, dtype=object)

    return (docs.withColumn(key, F.xxhash64("text")).join(spans, ["doc_id", key], "left")
            .withColumn("text", cut("text", cuts)).select(docs.columns))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that repeats an earlier one, with its place in the original text."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
