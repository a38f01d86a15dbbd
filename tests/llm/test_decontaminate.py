"""Recall of edited passages and exact edit distances."""

import random

import pytest

from corpus_pipeline import drop_benchmark_leaks
from lapsewatch.llm.decontaminate import Benchmark, benchmark_leaks, edits_within


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edits_equal_dynamic_programming():
    rng = random.Random(8)
    for _ in range(500):
        item = rng.choices(range(4), k=rng.randint(1, 12))
        text = rng.choices(range(4), k=rng.randint(0, 20))
        assert edits_within(item, text)[0] == plain_edits(item, text)


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at:at + (kind != 1)] = [] if kind == 0 else [f"new{rng.randrange(999)}"]
    return words


def test_recall_over_all_allowed_edits():
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 60)) for _ in range(150)]
    benchmark = Benchmark([(i, " ".join(w)) for i, w in enumerate(items)])
    found = wanted = 0
    for i, words in enumerate(items):
        for edits in range(0, len(words) // 5 + 1, 2):
            text = rng.choices(vocabulary, k=50) + edited(words, edits, rng) + rng.choices(vocabulary, k=50)
            wanted += 1
            found += any(item == i for _, item, _, _ in benchmark.leaks([" ".join(text)]))
    assert found / wanted >= 0.9
    clean = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(50)]
    assert benchmark.leaks(clean) == []


@pytest.mark.parametrize("kind", ["replace", "insert", "delete"])
def test_recall_at_the_limit_for_each_kind_of_edit(kind):
    rng = random.Random(10)
    vocabulary = [f"v{i}" for i in range(3000)]
    sizes = [10, 15, 20, 24, 40, 150]
    items = [rng.choices(vocabulary, k=size) for size in sizes for _ in range(80)]
    benchmark = Benchmark([(i, " ".join(w)) for i, w in enumerate(items)])
    texts = []
    for words in items:
        text = list(words)
        for at in sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True):
            text[at:at + (kind != "insert")] = [] if kind == "delete" else [rng.choice(vocabulary)]
        texts.append(" ".join(rng.choices(vocabulary, k=30) + text + rng.choices(vocabulary, k=30)))
    found = {text for text, item, _, _ in benchmark.leaks(texts) if text == item}
    for n, size in enumerate(sizes):
        assert len(found & set(range(80 * n, 80 * n + 80))) >= 80 * 0.9, size
    assert len(found) >= len(items) * 0.95


def test_a_fifth_of_the_words_may_be_edited():
    for size in (5, 10, 20, 50):
        words = [f"w{i}" for i in range(size)]
        benchmark = Benchmark([(1, " ".join(words))])
        for edits in (size // 5, size // 5 + 1):
            text = " ".join(words[:-edits] + ["new"] * edits)
            assert benchmark.leaks([text]) == ([(0, 1, 0, edits)] if edits == size // 5 else []), (size, edits)


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item)],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, f"a b c, {item.upper()}! d", 0), (2, None, 0), (3, "", 0), (4, item, 0),
                                  (4, item, 0), (5, item[:40], 0)], "doc_id long, text string, item_id int")
    rows = sorted(tuple(r) for r in benchmark_leaks(docs, benchmark).collect())
    assert rows == [(1, 1, 3, 0), (4, 1, 0, 0), (4, 1, 0, 0)]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_leaking_documents_without_an_id_are_dropped(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"a {item}"), (None, "clean"), (None, None), (1, item), (2, "clean")],
                                 "doc_id long, text string")
    rows = {tuple(r) for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()}
    assert rows == {(None, "clean"), (None, None), (2, "clean")}
