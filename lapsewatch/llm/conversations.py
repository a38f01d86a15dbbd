"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Each turn is kept, given another role or deleted, and
empty turns may be inserted.  The cheapest edits win, and of equally cheap ones those
whose initials (the audit) sort first.

A cost DP over the states of that order finds the edits on cheapest paths.  They form
a graph.  Its nodes are ranked by the audit letters that follow them: by one letter,
then two, four and so on, each round joining two ranks over a pointer that it doubles.
Ranks choose between paths, and the doubled pointers collect the chosen one.

Long conversations are cut into blocks of turns.  A block's least costs between any
two states, and the order of their audits, are enough to join the blocks of a
conversation without its turns; every block is then repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.staging import staged
from lapsewatch.operators.ordering import with_group_position

BLOCK_TURNS = 4096
LETTERS = "DIKR"  # delete, insert, keep, rerole
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
FAR = 1 << 40
WHITE = " \t\n\x0b\f\r"
# States are the roles so far: none, a system turn, then a user or an assistant turn last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]
ALLOWED = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
           (ASSISTANT, "u"): USER}
CLOSING = [[], [USER, ASSISTANT], [ASSISTANT], []]  # turns to insert at the end, by state
LEGAL_PAIRS = ["su", "ua", "au"]
FAULTS = ["", "blank", "duplicate", "truncated"]


class Repair(NamedTuple):
    """``turns`` after the edits, in order of ``step``, and a row of counts for each conversation."""

    turns: DataFrame
    conversations: DataFrame


def _edits() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By kind of turn and state: each letter's cost and next state, and least costs past the turn."""
    cost = np.full((16, 4, 4), FAR)
    head = np.zeros((16, 4, 4), np.int64)
    for kind in range(16):
        initial, fault = "sua "[kind // 4], FAULTS[kind % 4]
        for state in range(4):
            to = {"D": state, "I": FOLLOWING[state]}
            if fault not in ("blank", "duplicate"):
                to["R"] = FOLLOWING[state]
                if (state, initial) in ALLOWED:
                    to["K"] = ALLOWED[state, initial]
            for letter, then in to.items():
                extra = TRUNCATED_COST * (fault == "truncated" and letter in "KR")
                cost[kind, state, LETTERS.index(letter)] = COSTS[letter] + extra
                head[kind, state, LETTERS.index(letter)] = then
    past = np.full((16, 4, 4), FAR)
    for letter in (0, 2, 3):
        for state in range(4):
            to = head[:, state, letter]
            kinds = np.arange(16)
            past[kinds, state, to] = np.minimum(past[kinds, state, to], cost[:, state, letter])
    for _ in range(3):  # turns inserted before it
        past = np.minimum(past, COSTS["I"] + past[:, FOLLOWING])
    return cost, head, past


EDIT_COST, EDIT_HEAD, PAST_TURN = _edits()


class Paths:
    """Cheapest paths through a block of turns to each of the states after it."""

    def __init__(self, kinds: np.ndarray):
        size = len(kinds)
        left = np.full((size + 1, 4, 4), FAR)  # turn, state, last state: cost to go
        left[size][np.arange(4), np.arange(4)] = 0
        for i in range(size - 1, -1, -1):
            left[i] = (PAST_TURN[kinds[i]][:, :, None] + left[i + 1][None]).min(axis=1)
        self.cost = np.minimum(left[0], FAR)
        # Edits on cheapest paths: their letters differ at a node, so the least one leads on.
        turn, state, goal = np.indices((size, 4, 4))
        self.letter = np.zeros((size + 1, 4, 4), np.int64)
        after = np.arange((size + 1) * 16).reshape(size + 1, 4, 4)
        for code in reversed(range(4)):
            then = EDIT_HEAD[kinds][:, :, code, None]
            to = turn + (LETTERS[code] != "I"), np.broadcast_to(then, turn.shape), goal
            best = EDIT_COST[kinds][:, :, code, None] + left[to] == left[:-1]
            best &= left[:-1] < FAR
            self.letter[:-1][best] = code + 1
            after[:-1][best] = np.ravel_multi_index(to, after.shape)[best]
        ranks, pointer = self.letter.ravel(), after.ravel()
        self.pointers, length = [pointer], 1
        while (ranks[pointer] > 0).any():
            _, ranks = np.unique(ranks * (ranks.max() + 1) + ranks[pointer], return_inverse=True)
            ranks = np.where(self.letter.ravel() > 0, ranks + 1, 0)
            pointer = pointer[pointer]
            self.pointers.append(pointer)
            length *= 2
        self.ranks = ranks[:16].reshape(4, 4)

    def edits(self, first: int, last: int) -> list[tuple[int | None, str, str]]:
        """Turn, letter and new role of each edit on the least path between two states."""
        nodes = np.array([first * 4 + last])
        for pointer in self.pointers:  # each covers as many further edits as the ones before
            nodes = np.concatenate([nodes, pointer[nodes]])
        nodes = pd.unique(nodes)
        codes = self.letter.ravel()[nodes]
        turns, states, _ = np.unravel_index(nodes[codes > 0], self.letter.shape)
        return [(None if LETTERS[c] == "I" else int(t), LETTERS[c],
                 ROLES[FOLLOWING[s]] if LETTERS[c] in "IR" else "")
                for t, s, c in zip(turns, states, codes[codes > 0] - 1)]


def _block_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [Paths(np.array([t["kind"] for t in turns])) for turns in rows.turns]
        yield pd.DataFrame({"conv_id": rows.conv_id, "block": rows.block,
                            "costs": [p.cost.ravel() for p in found],
                            "ranks": [p.ranks.ravel() for p in found]})


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states between a conversation's blocks on its least path, and its cost."""
    closing = np.array([0 if s in (NONE, ASSISTANT) else COSTS["I"] * len(CLOSING[s]) for s in range(4)])
    for rows in batches:
        out = []
        for conv_id, blocks in zip(rows.conv_id, rows.blocks):
            left = [closing]
            for block in reversed(blocks):
                left.append((np.reshape(block["costs"], (4, 4)) + left[-1]).min(axis=1))
            state = NONE
            for block, after in zip(blocks, left[-2::-1]):
                costs = np.reshape(block["costs"], (4, 4))[state] + after
                ranks = np.where(costs == costs.min(), np.reshape(block["ranks"], (4, 4))[state], FAR)
                out.append((conv_id, block["block"], state, int(ranks.argmin()),
                            block is blocks[-1], int(left[-1][NONE])))
                state = out[-1][3]
        yield pd.DataFrame(out, columns=["conv_id", "block", "first", "last", "ends", "cost"])


def _block_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for r in rows.itertuples():
            edits = Paths(np.array([t["kind"] for t in r.turns])).edits(r.first, r.last)
            edits += [(None, "I", ROLES[s]) for s in CLOSING[r.last] if r.ends]
            step = r.block * 4 * BLOCK_TURNS
            out += [(r.conv_id, step + i, None if t is None else r.turns[t]["position"], letter, role)
                    for i, (t, letter, role) in enumerate(edits)]
        names = ["conv_id", "step", "position", "edit", "new_role"]
        yield pd.DataFrame(out, columns=names).astype({"position": "Int64"})


def repair(turns: DataFrame) -> Repair:
    """Repairs the conversations of ``turns`` (``conv_id, turn, role, text``).

    ``Repair.turns`` has ``conv_id, step, edit, role, text``: one row for each edit
    in order, deleted turns included.  ``Repair.conversations`` has ``conv_id, gaps,
    blank, duplicate, truncated, illegal, cost``.

    Turns are taken by number, those without one first, then by role and text.  Null
    roles and texts count as one space.  Blank turns and those whose role and text
    came earlier must go; keeping one that doesn't end in ``.``, ``!`` or ``?`` costs
    extra.  Rows without a ``conv_id`` are left out, and so are other columns.
    """
    rows = turns.dropna(subset=["conv_id"]).select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = staged(with_group_position(
        rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")],
        "position", "long"), "turns")
    kept = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    slim = rows.select("conv_id", "turn", "position", initial.alias("initial"),
                       F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content"),
                       (kept == "").alias("blank"),
                       (~F.substring(kept, -1, 1).isin(".", "!", "?")).alias("open"))
    # Written, so that Spark can split the join on a turn that is repeated very often.
    repeated = staged(slim.groupBy("conv_id", "content").agg(
        F.min("position").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-turns")
    fault = (F.when(F.col("blank"), 1).when(F.col("position") > F.col("earliest"), 2)
             .when(F.col("open"), 3).otherwise(0))
    kind = (F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 4)
            .when(F.col("initial") == "a", 8).otherwise(12) + fault)
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS)
    coded = slim.join(repeated, ["conv_id", "content"], "left").select(
        "conv_id", "turn", "position", "initial", kind.alias("kind"), block.alias("block"))
    coded = staged(coded, "turn-kinds")
    blocks = staged(coded.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(
        F.struct("position", "kind", "initial"))).alias("turns")), "turn-blocks")

    key = f"conv_id {dict(rows.dtypes)['conv_id']}"
    costs = blocks.mapInPandas(_block_costs, f"{key}, block long, costs array<long>, ranks array<long>")
    joined = staged(costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "block", "costs", "ranks"))).alias("blocks")).mapInPandas(
        _joined, f"{key}, block long, first int, last int, ends boolean, cost long"), "block-states")
    edits = blocks.join(joined, ["conv_id", "block"]).mapInPandas(
        _block_edits, f"{key}, step long, position long, edit string, new_role string")
    texts = rows.select("conv_id", "position", "role", "text")
    repaired = edits.join(texts, ["conv_id", "position"], "left").select(
        "conv_id", "step", "edit", F.when(F.col("new_role") != "", F.col("new_role"))
        .otherwise(F.col("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    # Pairs of neighbours lie within a block, or at the end of one and the start of the next.
    pairs = F.transform("turns", lambda t, i: F.concat(t.initial, F.get("turns", i + 1).initial))
    within = blocks.select("conv_id", F.size(F.filter(
        pairs, lambda p: p.isNotNull() & ~p.isin(LEGAL_PAIRS))).cast("long").alias("illegal"))
    edge = coded.where((F.col("position") % BLOCK_TURNS).isin(0, 1)).select(
        "conv_id", "initial", F.floor(F.col("position") / BLOCK_TURNS).alias("edge"),
        (F.col("position") % BLOCK_TURNS).alias("side"))
    across = edge.where("side = 0").join(
        edge.where("side = 1").select("conv_id", "edge", F.col("initial").alias("then")),
        ["conv_id", "edge"]).where(~F.concat("initial", "then").isin(LEGAL_PAIRS)).select(
        "conv_id", F.lit(1).cast("long").alias("illegal"))
    illegal = within.union(across).groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = coded.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[
        F.count_if(F.col("kind") % 4 == i).alias(FAULTS[i]) for i in (1, 2, 3)])
    cost = joined.where("ends").select("conv_id", "cost")
    return Repair(repaired, counts.join(illegal, "conv_id").join(cost, "conv_id"))
