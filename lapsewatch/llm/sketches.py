"""Fingerprints of documents: the smallest hashes of their word shingles.

A sketch holds the ``size`` smallest distinct shingle hashes in ascending order.
Sketches of two parts merge into the sketch of both, and two sketches tell how
alike their texts are, how much of one is in the other and how many distinct
shingles each has.  All functions build Spark columns from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_HASHES = 128
MERGED_AT_ONCE = 64  # sketches of a group that one row gathers
WHITE = r"[\x20\x09-\x0D]+"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, width: int = SHINGLE_WORDS, size: int = SKETCH_HASHES) -> Column:
    """The sketch of a text's lower-cased words, in shingles of ``width`` words.

    Fewer words are one shingle.  Null texts and texts without words have an empty
    sketch; equal texts have equal ones.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE), "")

    def shingles(found: Column) -> Column:
        # Beyond the last word there are nulls, which a hash skips.
        hashes = F.transform(found, lambda word, i: F.xxhash64(
            word, *[F.get(found, i + k) for k in range(1, width)]))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(found) - (width - 1), F.lit(1)))

    return _smallest(_once(words, shingles), size)


def merged(left: Column, right: Column, size: int = SKETCH_HASHES) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merged_by_group(parts: DataFrame, keys: list[str], name: str = "sketch",
                    size: int = SKETCH_HASHES) -> DataFrame:
    """One sketch for each group of ``parts``: ``keys`` and ``name``.

    Large groups merge in rounds of at most about ``MERGED_AT_ONCE`` sketches a row,
    so that no task gathers a whole group.  Null sketches add nothing; groups with
    nothing else are left out.
    """
    parts = parts.select(*keys, name).dropna(subset=[name]).distinct()
    rows, turn = parts.count(), 0
    while rows > MERGED_AT_ONCE:
        rows, turn = rows // MERGED_AT_ONCE, turn + 1
        bucket = F.pmod(F.xxhash64(name, F.lit(turn)), F.lit(max(1, rows)))
        parts = parts.groupBy(*keys, bucket.alias("_bucket")).agg(
            _smallest(F.flatten(F.collect_list(name)), size).alias(name)).drop("_bucket")
    return parts.groupBy(*keys).agg(_smallest(F.flatten(F.collect_list(name)), size).alias(name))


def resemblance(left: Column, right: Column, size: int = SKETCH_HASHES) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    both = merged(left, right, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(left, right)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(hashes: Column, size: int = SKETCH_HASHES) -> Column:
    """Estimated number of distinct shingles, exact below ``size``."""
    filled = (F.element_at(hashes, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(hashes) < size, F.size(hashes).cast("double")).otherwise((size - 1) / filled)


def containment(part: Column, whole: Column, size: int = SKETCH_HASHES) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 if ``part`` has none."""
    union = distinct_shingles(merged(part, whole, size), size)
    share = resemblance(part, whole, size) * union / distinct_shingles(part, size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def as_text(hashes: Column) -> Column:
    """A sketch in one string, eight bytes a hash, in base 64."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")
