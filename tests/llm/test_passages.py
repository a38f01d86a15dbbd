"""Repeated passages: which occurrence stays, offsets, and clean texts."""

import random
import re

from lapsewatch.llm.passages import repeated_passages, without_repeated_passages


def sentences(prefix, n):
    return " ".join(f"{prefix.capitalize()}{i} one two three four five six." for i in range(n))


def test_later_occurrences_go_and_the_first_stays(spark):
    shared, common = sentences("shared", 8), "The same short line.\n"
    texts = {1: common + sentences("a", 3), 2: f"{common}{sentences('b', 4)} {shared}\nend of b",
             3: f"{sentences('c', 2)}\n{shared.upper()} Own end.", 4: shared, 5: "", 6: None}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()],
                                 "doc_id long, text string, start int")
    spans = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(spans) == {3, 4} and all(r.first_doc_id == 2 for r in spans.values())
    assert texts[3][spans[3].start:spans[3].stop].strip() == shared.upper()
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left == {**texts, 3: sentences("c", 2) + "\nOwn end.", 4: ""}
    assert without_repeated_passages(docs).columns == docs.columns


def test_repeats_within_a_text_and_repeated_rows(spark):
    shared = sentences("again", 6)
    docs = spark.createDataFrame([(1, f"{shared}\nmiddle\n{shared}"), (None, shared), (7, "...." * 50_000),
                                  (8, "x y z"), (8, "x y z")], "doc_id long, text string")
    spans = repeated_passages(docs).collect()
    assert [(r.doc_id, r.start, r.stop) for r in spans] == [(1, len(shared) + 8, 2 * len(shared) + 8)]
    assert without_repeated_passages(docs).count() == 5
    assert repeated_passages(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_cuts(spark):
    shared, own = sentences("shared", 6), sentences("own", 9)
    docs = spark.createDataFrame([(1, shared, "a", "b"), (5, own, "c", "d"), (5, f"Start.\n{shared}", "e", "f"),
                                  (5, own, "c", "d")], "doc_id long, text string, _cuts string, text_hash string")
    left = sorted(map(tuple, without_repeated_passages(docs).collect()))
    assert left == sorted([(1, shared, "a", "b"), (5, own, "c", "d"), (5, own, "c", "d"),
                           (5, "Start.\n", "e", "f")])


def test_equals_a_plain_search_for_units_seen_before(spark):
    rng = random.Random(8)
    lines = [f"line {i} " + "word " * rng.randint(0, 4) for i in range(30)]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen, expected = set(), {}
    for i, text in texts.items():
        kept = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            if " ".join(line.split()) not in seen:
                kept.append(line)
            seen.add(" ".join(line.split()))
        expected[i] = "".join(kept)
    assert {r.doc_id: r.text for r in without_repeated_passages(docs, shortest=1).collect()} == expected
