"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import heapq
import random
import re

import pytest

from lapsewatch.llm import conversations as C

GRAMMAR = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, audit and result of the cheapest edits, tried in order of cost and audit."""
    seen, best = set(), [(0, "", 0, "", ())]
    while best:
        cost, audit, at, roles, out = heapq.heappop(best)
        if at == len(turns) and GRAMMAR.fullmatch(roles):
            return cost, audit, list(out)
        state = at, roles[:1] + roles[-1:] + str(len(roles) % 2)
        if state in seen:
            continue
        seen.add(state)
        options = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            options.append((3, "D", 1, None, text))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                options += [(extra, "K", 1, role, text), *((2 + extra, "R", 1, r, text)
                                                           for r in ("user", "assistant"))]
        for more, letter, step, role, text in options:
            new = roles + (role[0] if role is not None else "")
            if role is None or re.fullmatch(r"s|s?(ua)*u?", new):
                heapq.heappush(best, (cost + more, audit + letter, at + step, new,
                                      out + (((role, text),) if role is not None else ())))


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(" \t\n\x0b\f\r")
        out.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen
                    else "truncated" if body[-1] not in ".!?" else ""))
        seen.add((role, text))
    return out


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_the_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK_TURNS", block)
    rng = random.Random(block)
    talks = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                  rng.choice(["Yes.", "So it is", "", " \n", f"Number {i}!", f"Number {i}", f"Is it {i}? "]))
                 for i in range(rng.choice([1, 2, 4, 7, 11]))] for c in range(150)}
    rows = [(c, i, *turn, "extra") for c, talk in talks.items() for i, turn in enumerate(talk)]
    rng.shuffle(rows)
    found = C.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string"))
    edits = {c: [] for c in talks}
    for r in sorted(found.turns.collect(), key=lambda r: (r.conv_id, r.step)):
        edits[r.conv_id].append(r)
    counts = {r.conv_id: r for r in found.conversations.collect()}
    for c, talk in talks.items():
        marked = faults(talk)
        cost, audit, repaired = cheapest(marked)
        assert (counts[c].cost, "".join(r.edit for r in edits[c])) == (cost, audit)
        assert [(r.role, r.text) for r in edits[c] if r.edit != "D"] == repaired
        pairs = [a[0][0] + b[0][0] for a, b in zip(talk, talk[1:])]
        assert counts[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (counts[c].blank, counts[c].duplicate, counts[c].truncated, counts[c].gaps) == (
            *(sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")), 0)


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "Ho."), (1, 9, None, None), (None, 0, "user", "x"),
            (2, None, "user", "Same."), (2, None, "user", "Same."), (3, 0, "", "long. " * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = C.repair(turns)
    assert {tuple(r) for r in found.conversations.collect()} == {
        (1, 3, 1, 0, 0, 1, 3), (2, 0, 0, 1, 0, 1, 5), (3, 0, 0, 0, 0, 0, 3)}
    empty = C.repair(turns.limit(0))
    assert empty.turns.count() == empty.conversations.count() == 0
