"""Quality rules for documents, with repetition found by suffix arrays.

The words of many documents are sorted into one suffix array by prefix
doubling, in numpy, with matches kept inside each document.  The deepest
longest-common-prefix interval that holds a suffix gives the longest repeated
passage that starts there; together these passages cover the same words as all
maximal repeats.  A document is rejected if repeats cover too much of it or if
one of them is too long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 20
WINDOW = 8  # words of a window; a power of two
MOST_REPEATED = 30  # per cent of words in repeated windows
SHORTEST_REPEAT = 4  # words; a power of two
MOST_COVERED = 0.5  # share of words that repeats may cover
LONGEST_REPEAT = 0.25  # share of the words that one repeat may take
SORTED_WORDS = 400_000  # words sorted at once; a longer document is sorted alone
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
RULES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, covered_words long, longest_repeat long")


def suffix_ranks(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Prefix doubling: the length, the ranks, and the positions that still tie.

    Positions of equal rank start equal windows of that length in one document.
    """
    n = len(words)
    key = owner * (words.max(initial=0) + 1) + words
    live, rank, length = np.arange(n), np.zeros(n + 1, np.int64), 1
    rank[n] = -1
    while live.size:
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(new)
        base = rank[live]
        # Ranks are places in the suffix array: a tie's place plus the place within the tie.
        tie = np.flatnonzero(np.concatenate([[True], base[1:] != base[:-1]]))
        within = np.arange(live.size) - np.repeat(tie, np.diff(np.append(tie, live.size)))
        sizes = np.diff(np.append(starts, live.size))
        rank[live] = base + np.repeat(within[starts], sizes)
        live = live[np.repeat(sizes > 1, sizes)]
        yield length, rank, live
        after = live + length
        inside = after < n
        inside[inside] = owner[after[inside]] == owner[live[inside]]
        key = rank[live] * (n + 2) + np.where(inside, rank[np.minimum(after, n)] + 1, 0)
        length *= 2


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in the union of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def repeats(documents: list[list[bytes]]) -> np.ndarray:
    """For each document: words in repeated windows, words in repeats, the longest repeat."""
    sizes = np.array([len(d) for d in documents])
    found = np.zeros((len(documents), 3), np.int64)
    n = int(sizes.sum())
    if not n:
        return found
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(documents)), np.int64, n)
    owner = np.repeat(np.arange(len(documents)), sizes)
    levels, tied = [], np.empty(0, np.int64)
    for length, rank, live in suffix_ranks(words, owner):
        levels.append((length, rank.astype(np.int32)))
        if length == WINDOW and live.size:
            found[:, 0] = np.bincount(owner[covered(live, WINDOW, n)], minlength=len(documents))
        if length == SHORTEST_REPEAT:
            tied = live
    if tied.size:
        suffixes = tied[np.argsort(rank[tied])]
        left, right = suffixes[:-1].copy(), suffixes[1:].copy()
        common = np.zeros(len(left), np.int64)
        for length, ranks in reversed(levels):
            same = ranks[np.minimum(left, n)] == ranks[np.minimum(right, n)]
            for part in (left, right, common):
                part[same] += length
        longest = np.maximum(np.append(common, 0), np.append(0, common))
        found[:, 1] = np.bincount(owner[covered(suffixes, longest, n)], minlength=len(documents))
        np.maximum.at(found[:, 2], owner[suffixes], longest)
    return found


def measures(texts: list[str]) -> pd.DataFrame:
    """The measures of RULES for each text."""
    rows, waiting, repeated, held = [], [], [], 0
    for text in texts:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        rows.append((len(words), len(text) - sum(map(text.count, SPACES)),
                     sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))))
        if waiting and held + len(words) > SORTED_WORDS:
            repeated.append(repeats(waiting))
            waiting, held = [], 0
        waiting.append(words)
        held += len(words)
    repeated.append(repeats(waiting))
    names = [part.split()[0] for part in RULES.split(", ")]
    return pd.DataFrame(np.hstack([np.array(rows, np.int64).reshape(-1, 4),
                                   np.concatenate(repeated)]), columns=names)


def quality_measures(text: Column) -> Column:
    @F.pandas_udf(RULES)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield measures(["" if t is None else t for t in texts])

    return column(text)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``quality`` struct of measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails; columns so named are replaced.
    """
    q = F.col("quality")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MOST_REPEATED * q.n_words)
    return (docs.withColumn("quality", quality_measures(docs["text"]))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (q.covered_words <= MOST_COVERED * q.n_words)
                        & (q.longest_repeat <= LONGEST_REPEAT * q.n_words)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words")],
        "base_failed", "kept", "quality.covered_words", "quality.longest_repeat")
