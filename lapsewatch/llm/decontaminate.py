"""Benchmark passages in documents, found under edits.

Words of windows and benchmark items take the same random walks: each step
writes the current word and moves on or stays by a random bit of the step and
the word.  Walks turn edit distance into Hamming distance: after an edit they
soon fall back in step.  After many edits they don't, so a long item is walked from
several of its words on; somewhere its edits are no denser than on the whole.  Items
and windows that agree on a few sampled steps of a walk become candidates; enough
samples are drawn to reach the target recall.  The edit distance between the item and
the item-sized window around each candidate is then computed exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EDITED_PERCENT = 20  # of an item's words, at most, in a passage
SHORTEST_ITEM = 5  # words; shorter items name no passage
RECALL = 0.97
STEPS_APART = 0.5  # share of steps that differ at the lowest similarity, measured for deletions
SAMPLED_STEPS = 4
STEPS_PERCENT = 150  # of a walk's words; later steps run past a passage that lost words
WALKS = 8
LONGEST_WALK = 15  # words of an item that one walk crosses; longer items take several
PART = 12  # words that each of those crosses
CHARACTERS_AT_ONCE = 20_000_000  # of items broadcast together; further items take further passes
SEED = 11
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
LEAKS = "doc_id long, item_id long, first_word long, edits int"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def allowed_edits(words: int) -> int:
    """Most word edits in a passage of an item with so many words, in whole numbers."""
    return words * EDITED_PERCENT // 100


def edits_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits between ``item`` and a run of ``text``, and the first such run's end.

    Works on whole columns of the edit table as bits of one integer.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = (size, 0)
    for end, word in enumerate(text, 1):
        match = places.get(word, 0)
        across = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(across | up) & full, up & across
        score += bool(plus & last) - bool(minus & last)
        best = min(best, (score, end))
        plus, minus = plus << 1 & full, minus << 1 & full
        across = match | down
        up, down = minus | ~(across | plus) & full, plus & across
    return best


def walk_starts(words: int) -> list[int]:
    """The words of an item that its walks start from."""
    if words <= LONGEST_WALK:
        return [0]
    return np.linspace(0, words - PART, -(-words // PART)).astype(int).tolist()


class Benchmark:
    """Items and the keys of their sampled walks."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = {i: split_words(t) for i, t in items}
        words = {i: w for i, w in words.items() if len(w) >= SHORTEST_ITEM}
        self.numbers = {w: n for n, w in enumerate(sorted({*chain(*words.values())}), 1)}
        self.items = {i: [self.numbers[w] for w in ws] for i, ws in words.items()}
        self.vocabulary = {i: set(ws) for i, ws in self.items.items()}
        rng = np.random.default_rng(SEED)
        parts = sorted((min(len(ws), PART) if len(ws) > LONGEST_WALK else len(ws), i, start)
                       for i, ws in self.items.items() for start in walk_starts(len(ws)))
        # Parts up to a fifth longer than the smallest of their group share its windows.
        self.groups: list[tuple[int, int, list]] = []
        tables = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - STEPS_APART) ** SAMPLED_STEPS))
        while parts:
            size = parts[0][0]
            group = [part for part in parts if part[0] <= 1.2 * size]
            parts = parts[len(group):]
            steps = size * STEPS_PERCENT // 100
            tails = [self.items[i][start:start + steps] for _, i, start in group]
            laid = np.concatenate([tail + [0] * steps for tail in tails])
            starts = np.cumsum([0, *(len(tail) + steps for tail in tails[:-1])])
            places = np.array([part[1:] for part in group])
            samples = []
            for w in range(WALKS):
                turns = rng.integers(0, 1 << 62, steps, np.int64) * 2 + 1
                mix = rng.integers(1, 1 << 62, len(self.numbers) + 1, np.int64)
                # One from each quarter, as neighbouring steps often write the same word.
                edges = np.linspace(0, steps, SAMPLED_STEPS + 1).astype(int)
                picked = [rng.integers(edges[:-1], edges[1:]) for _ in range(w, tables, WALKS)]
                keyed = []
                for p, keys in zip(picked, self.keys(mix[laid], starts, turns, picked)):
                    order = np.argsort(keys, kind="stable")
                    keyed.append((p, keys[order], places[order]))
                samples.append((turns, mix, keyed))
            self.groups.append((size, size - allowed_edits(group[-1][0]), samples))

    @staticmethod
    def keys(words: np.ndarray, starts: np.ndarray, turns: np.ndarray,
             picked: list[np.ndarray]) -> list[np.ndarray]:
        """The walk over hashed words from every start, hashed at each set of picked steps."""
        at, out = starts.copy(), [np.zeros(len(starts), np.int64) for _ in picked]
        wanted = defaultdict(list)
        for n, steps in enumerate(picked):
            for s in steps:
                wanted[s].append(n)
        for step in range(max((s for p in picked for s in p), default=-1) + 1):
            word = words[at]
            for n in wanted[step]:
                out[n] = out[n] * 1_000_003 + word
            at += word * turns[step] < 0  # a random bit of the step and the word
        return out

    def candidates(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of a window's first word, an item and the item's word there, which agree on a sample."""
        known = np.concatenate([[0], np.cumsum(words > 0)])
        for size, enough, samples in self.groups:
            padded = np.concatenate([words, np.zeros(2 * size + 1, words.dtype)])
            # A passage within the limit holds this many of the item's words in this window.
            ends = np.minimum(np.arange(len(words)) + size, len(words))
            starts = np.flatnonzero(known[ends] - known[:-1] >= enough)
            if not starts.size:
                continue
            for turns, mix, keyed in samples:
                found = self.keys(mix[padded], starts, turns, [p for p, _, _ in keyed])
                for keys, (_, table, places) in zip(found, keyed):
                    low = np.searchsorted(table, keys, "left")
                    hit = np.flatnonzero(table[np.minimum(low, len(table) - 1)] == keys)
                    low = low[hit]
                    times = np.searchsorted(table, keys[hit], "right") - low
                    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    yield np.column_stack([np.repeat(starts[hit], times),
                                           places[np.repeat(low, times) + within]])

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """Text number, item id, first word and edits of each item's closest passage."""
        words = [split_words(t) for t in texts]
        bounds = np.cumsum([0, *map(len, words)])
        ids = np.fromiter(map(self.numbers.get, chain.from_iterable(words), repeat(0)),
                          np.int64, bounds[-1])
        found = np.concatenate([np.empty((0, 3), np.int64), *self.candidates(ids)])
        text = np.searchsorted(bounds, found[:, 0], "right") - 1
        windows = np.unique(np.column_stack([text, found[:, 1], found[:, 0] - found[:, 2]]), axis=0)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, start in windows.tolist():
            wanted = self.items[item]
            allowed = allowed_edits(len(wanted))
            if best.get((text, item), (1 << 30,))[0] == 0:
                continue
            low = max(start - allowed, bounds[text])
            high = min(start + len(wanted) + 2 * allowed, bounds[text + 1])
            near = ids[low:high].tolist()
            # Words that aren't edited stand in the passage, so enough words there are the item's.
            if sum(map(self.vocabulary[item].__contains__, near)) < len(wanted) - allowed:
                continue
            edits, end = edits_within(wanted, near)
            if edits <= allowed:
                # From its end backwards, the run is found again and shows where it starts.
                _, length = edits_within(wanted[::-1], near[:end][::-1])
                first = int(low + end - length - bounds[text])
                best[text, item] = min(best.get((text, item), (1 << 30, 0)), (edits, first))
        return [(text, item, first, edits) for (text, item), (edits, first) in best.items()]


def _item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items in blocks of bounded size, one text for each item_id."""
    items = benchmark.dropna(subset=["item_id"]).groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // CHARACTERS_AT_ONCE))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in part.orderBy("item_id").collect()])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, edits``: each item's closest passage in each document.

    A passage counts if at most a fifth of the item's words are edited.  Items
    are taken in blocks of bounded size, each against all documents.  Null
    texts and items shorter than five words match nothing; rows without an
    item_id are left out, and of rows that repeat one, the smallest text counts.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for shared in _item_blocks(benchmark):
        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            wanted = Benchmark(shared.value)
            for rows in batches:
                for start in range(0, len(rows), 500):
                    some = rows.iloc[start:start + 500]
                    found = pd.DataFrame(wanted.leaks(list(some.text)),
                                         columns=["text", "item_id", "first_word", "edits"])
                    found["doc_id"] = some.doc_id.to_numpy()[found.text.to_numpy(int)]
                    yield found[["doc_id", "item_id", "first_word", "edits"]]

        found = found.union(docs.select("doc_id", "text").mapInPandas(search, LEAKS))
    return found


def _clean(text: Column, shared: Broadcast) -> Column:
    @F.pandas_udf("boolean")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted = Benchmark(shared.value)
        for texts in batches:
            clean = np.ones(len(texts), bool)
            for start in range(0, len(texts), 500):
                for leak in wanted.leaks(list(texts.iloc[start:start + 500])):
                    clean[start + leak[0]] = False
            yield pd.Series(clean)

    return column(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, whatever their doc_id."""
    for shared in _item_blocks(benchmark):
        docs = docs.where(_clean(docs["text"], shared))
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
