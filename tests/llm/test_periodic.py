"""Periodic runs against a search over all periods, and texts without the repeats."""

import random

from lapsewatch.llm.periodic import collapsed_texts, periodic_runs


def all_runs(words):
    """Every maximal stretch of every period, tried one by one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)  # the smallest comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_equals_the_search_over_all_periods():
    rng = random.Random(5)
    held = 0
    for _ in range(500):
        words = []
        while len(words) < rng.choice([30, 120, 400]):
            part = [rng.choice([b"a", b"b", b"c"][:rng.randint(1, 3)])
                    for _ in range(rng.randint(1, 45))]
            words += (part * rng.randint(1, 12))[:rng.randint(1, 200)]
        held += len(expected := all_runs(words))
        assert periodic_runs(words) == expected
    assert held > 500


def test_collapsed_texts(spark):
    loop = "one two three " * 9
    texts = [(1, f"start {loop} end"), (2, None), (3, ""), (4, "  spare\twords \n here "),
             (5, "x " * 200_000), (5, "x " * 200_000), (None, loop)]
    docs = spark.createDataFrame([(i, t, "r") for i, t in texts],
                                 "doc_id long, text string, runs string")
    rows = collapsed_texts(docs).collect()
    assert [r.collapsed for r in rows] == ["start one two three end", "", "", "spare words here",
                                           "x", "x", "one two three"]
    assert [tuple(r.strongest) if r.strongest else None for r in rows] == [
        (1, 27, 3), None, None, None, (0, 200_000, 1), (0, 200_000, 1), (0, 27, 3)]
    assert rows[-1].doc_id is None and [len(r.runs) for r in rows] == [1, 0, 0, 0, 1, 1, 1]
    assert collapsed_texts(docs.limit(0)).count() == 0
