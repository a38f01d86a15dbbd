"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``radius`` bits are found by exact comparison in tiles.  A
tile holds distinct fingerprints with the same population counts in their four
16-bit quarters.  One changed bit changes one quarter's count by one, so two
tiles can only hold links if their counts differ by at most ``radius`` in all;
every other tile pair is skipped.  Within a tile pair numpy compares all
fingerprints by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.staging import staged

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TILE = 2048  # fingerprints in a tile, on average at most
QUARTERS = 4
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' hashes.  A text with
    fewer than ``width`` words is one shingle; null or no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, CHUNK):
        part = words[start:min(start + CHUNK, last) + width - 1]
        shingles = (map(b" ".join, zip(*(part[i:] for i in range(width))))
                    if len(words) >= width else [b" ".join(words)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > last).view(">i8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return column(text)


def _cell(value: Column) -> Column:
    """The quarters' population counts, six bits each, with room for neighbours."""
    parts = [(F.bit_count(F.shiftrightunsigned(value, 16 * q).bitwiseAND(F.lit(0xFFFF)))
              .cast("long") + F.lit(8)) * F.lit(1 << 6 * q) for q in range(QUARTERS)]
    return sum(parts[1:], parts[0])


def _offsets(radius: int) -> list[int]:
    """Steps to cells within ``radius``, one of each opposite pair, and zero."""
    steps = (s for s in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius)
    return sorted({max(v, -v) for v in (sum(d << 6 * q for q, d in enumerate(s)) for s in steps)})


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``radius`` bits, by blocks of rows."""
    left, right = left.view(np.uint64), right.view(np.uint64)
    rows, cols = [], []
    for start in range(0, len(left), 256):
        near = np.bitwise_count(left[start:start + 256, None] ^ right[None, :]) <= radius
        r, c = np.nonzero(near)
        rows.append(r + start)
        cols.append(c)
    return np.concatenate(rows), np.concatenate(cols)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: each node with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            break
        low = new
    keep = low != np.arange(len(nodes))
    return nodes[keep], nodes[low[keep]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that join all nodes whose fingerprints lie within ``radius`` bits.

    ``prints`` has one row for each distinct fingerprint: ``node, fingerprint``.
    Each tile pair gives at most one link for each of its nodes, so that a dense
    group never appears as all its pairs.
    """
    cells = prints.select("node", "fingerprint", _cell(F.col("fingerprint")).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = (cells.join(sizes, "cell")
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
             .groupBy("cell", "part")
             .agg(F.collect_list("node").alias("nodes"),
                  F.collect_list("fingerprint").alias("prints")))
    tiles = staged(tiles, "fingerprint-tiles")
    steps = F.explode(F.array(*[F.lit(s).cast("long") for s in _offsets(radius)]))
    left = tiles.select(F.col("cell").alias("own"), F.col("part").alias("own_part"),
                        F.col("nodes").alias("left_nodes"), F.col("prints").alias("left_prints"),
                        steps.alias("step")).withColumn("cell", F.col("own") + F.col("step"))
    pairs = left.join(tiles, "cell").where("step != 0 OR own_part <= part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(np.empty(0, np.int64),) * 2]
            for ln, lp, rn, rp in zip(rows.left_nodes, rows.left_prints, rows.nodes, rows.prints):
                i, j = linked(lp, rp, radius)
                a, b = ln[i], rn[j]
                if (apart := a != b).any():
                    found.append(spanning_links(a[apart], b[apart]))
            a, b = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"a": a, "b": b})

    return (pairs.select("left_nodes", "left_prints", "nodes", "prints")
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits, the document's own included.  Null and empty
    texts have fingerprint zero and link like any other; repeated rows stay.
    So do documents without an id: they link like any other, and their
    ``component_id`` is null if no document of their group has an id.
    """
    prints = staged(docs.select("doc_id", fingerprints(docs["text"], width).alias("fingerprint")),
                    "fingerprints")
    # Fingerprints are the nodes, as some may have no document with an id.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn(
        "node", F.col("fingerprint"))
    roots = connected_components(near_links(nodes, radius))
    # Written, so that the joins shuffle both sides and Spark can split a very large group
    # or a very common fingerprint.
    rooted = staged(nodes.join(roots, "node", "left").select(
        "fingerprint", "least", F.coalesce("root", "node").alias("root")), "fingerprint-roots")
    least = staged(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "group-ids")
    groups = staged(rooted.join(least, "root").select("fingerprint", "component_id"),
                    "near-duplicates")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hex."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
