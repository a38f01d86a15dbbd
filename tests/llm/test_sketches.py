"""Document sketches against sets of shingles counted in full."""

import random

import xxhash
from pyspark.sql import functions as F

from lapsewatch.llm import sketches as S


def shingle_hashes(text):
    words = (text or "").lower().split()
    found = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        value = 42
        for word in words[i:i + 5]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        found.add(value - (value >> 63 << 64))
    return found


def test_sketches_hold_the_smallest_hashes(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one  TWO three four", "a b c d e", " a\tb c d e\n", "Äß é x y z w",
             *(" ".join(rng.choice("abcde") * rng.randint(1, 3) for _ in range(n)) for n in (60, 900, 900)),
             "same words here again " * 40_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    rows = docs.select("n", S.sketch(F.col("text")).alias("s"), S.as_text(S.sketch("text")).alias("t"))
    for row in rows.collect():
        assert row.s == sorted(shingle_hashes(texts[row.n]))[:128]
        assert len(row.t) == -(-len(row.s) * 8 // 3) * 4
    assert docs.limit(0).select(S.sketch("text")).count() == 0


def test_estimates(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    for kept in (0, 300, 1000, 2000):
        other = words[:kept] + [f"x{rng.random()}" for _ in range(2000 - kept)]
        a, b = shingle_hashes(" ".join(words[:2000])), shingle_hashes(" ".join(other))
        row = spark.createDataFrame([(" ".join(words[:2000]), " ".join(other), " ".join(words))],
                                    "a string, b string, c string").select(
            *[S.sketch(c, size=512).alias(c) for c in "abc"]).select(
            S.resemblance("a", "b", 512).alias("r"), S.containment("a", "b", 512).alias("part"),
            S.containment("a", "c", 512).alias("all"), S.distinct_shingles("b", 512).alias("n")).first()
        assert abs(row.r - len(a & b) / len(a | b)) < 0.08
        assert abs(row.part - len(a & b) / len(a)) < 0.12 and row.all > 0.9
        assert abs(row.n / len(b) - 1) < 0.15


def test_merged_groups_equal_the_sketch_of_all(spark):
    rng = random.Random(5)
    texts = [("ab"[i % 3 == 0], " ".join(rng.choices("pqrstuvw", k=rng.randint(0, 12)))) for i in range(900)]
    parts = spark.createDataFrame(texts, "source string, text string").select(
        "source", S.sketch("text").alias("sketch"))
    for row in S.merged_by_group(parts, ["source"]).collect():
        every = set().union(*(shingle_hashes(t) for s, t in texts if s == row.source))
        assert row.sketch == sorted(every)[:128]
    assert S.merged_by_group(parts.limit(0), ["source"]).count() == 0
