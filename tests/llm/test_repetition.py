"""Suffix-array repeats against plain quadratic versions."""

import random

from lapsewatch.llm.repetition import judged, measures, repeats


def plain(words):
    """Words in repeated windows of eight; words in repeats of four or more; the longest."""
    n, longest = len(words), [0] * len(words)
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    windows = {p for i in range(n) if longest[i] >= 8 for p in range(i, i + 8)}
    spans = {p for i in range(n) if longest[i] >= 4 for p in range(i, i + longest[i])}
    return [len(windows), len(spans), max([k for k in longest if k >= 4], default=0)]


def test_equals_plain_version():
    rng = random.Random(4)
    docs = [[], [b"a"], [b"a"] * 30, [b"a", b"b"] * 9]
    for _ in range(60):
        words = rng.choices([b"a", b"b", b"c", b"d", b"e"], k=rng.randint(1, 60))
        docs.append(words + words[:rng.randint(0, 20)])
    assert repeats(docs).tolist() == [plain(d) for d in docs]
    assert repeats([]).tolist() == []


def test_measures():
    text = "One two\n \nOne two\n# é\x85&\x0b|\nOne two"
    row = measures([text]).iloc[0]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (9, 23, 3, 2)


def test_a_long_text_beside_short_ones():
    rows = measures(["x y", " ".join(str(i % 500_000) for i in range(500_100)), ""])
    assert rows.n_repeat_words.tolist() == [0, 200, 0]
    assert rows.longest_repeat.tolist() == [0, 100, 0]


def test_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    block = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, clean, 0), (3, clean, 0), (4, "a b " * 40, 0),
         (5, f"{clean} {block} end {block}", 0)], "doc_id long, text string, kept int")
    rows = sorted((r.doc_id, r.base_failed, r.kept) for r in judged(docs).collect())
    assert rows == [(1, True, False), (2, True, False), (3, False, True), (3, False, True),
                    (4, True, False), (5, True, False)]
    assert judged(docs.limit(0)).count() == 0
