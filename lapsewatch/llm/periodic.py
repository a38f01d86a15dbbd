"""Periodic stretches of a text: words that repeat over and over at one distance.

Words are read in order.  Each one's earlier occurrence adds to the match length
of its lag, the distance between the two; a lag that isn't continued has ended,
and a long enough match is reported at once as a run.  Only occurrences that can
belong to a run count: a run with period q matches over max(24 - q, 2q) words or
more, so an occurrence must agree in the words before it too, in 16 for lags under
16 and in 2b for lags from b to 2b.  The nearest such occurrence is then the
smallest period, and each word adds to one lag for each doubling at most, however
repetitive the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST_RUN = 24  # words
FEWEST_PERIODS = 3
CONTEXT = 16  # words that match, at least, in any run of these sizes
RUN = "struct<start: long, length: long, period: long>"
COLLAPSED = f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"


def occurrences(words: list[bytes]) -> np.ndarray:
    """Each word's earlier occurrences in context, in word order: word, lag, width of context."""
    numbers: dict[bytes, int] = {}
    ranks = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found, width, nearest = [np.empty((0, 3), np.int64)], 1, 1
    while len(ranks) > width:
        # From equal numbers for equal stretches to those for stretches of twice the width.
        pairs = ranks[:-width] * (ranks.max() + 1) + ranks[width:]
        distinct, ranks = np.unique(pairs, return_inverse=True)
        width *= 2
        if len(distinct) == len(ranks):
            break
        if width >= CONTEXT:
            order = np.argsort(ranks, kind="stable")
            same = np.flatnonzero(np.diff(ranks[order]) == 0)
            later, lags = order[same + 1], order[same + 1] - order[same]
            near = (lags >= nearest) & (lags < width)
            found.append(np.stack([later[near] + width - 1, lags[near],
                                   np.full(near.sum(), width)], axis=1))
            nearest = width
    every = np.concatenate(found)
    return every[np.argsort(every[:, 0], kind="stable")]


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period.

    A run is a stretch of at least 24 words and three periods that no neighbouring
    word extends.
    """
    runs: list[tuple[int, int, int]] = []
    matched: dict[int, tuple[int, int]] = {}  # by lag: last matching word, match length

    def end(lags: list[int]) -> None:
        for lag in lags:
            last, length = matched.pop(lag)
            if length + lag >= max(SHORTEST_RUN, FEWEST_PERIODS * lag):
                runs.append((last + 1 - length - lag, length + lag, lag))

    for word, lag, width in occurrences(words).tolist():
        end([other for other, (last, _) in matched.items() if last < word - 1])
        matched[lag] = word, matched.get(lag, (0, width - 1))[1] + 1
    end(list(matched))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, strongest, collapsed`` for each row of ``docs``.

    ``strongest`` is the run with most periods, the first and shortest-period one
    of equals, null without runs.  ``collapsed`` holds the words between white
    space that no run repeats, joined by single spaces.  Null and empty texts have
    no runs and an empty ``collapsed``; repeated rows and null ids stay, and other
    columns are ignored.
    """
    names = ["doc_id", "runs", "strongest", "collapsed"]

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows.doc_id, rows.text):
                words = (text or "").encode().split()
                runs = periodic_runs(words)
                best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]),
                           default=None)
                kept = without_repeats(words, runs) if runs else words
                fields = ("start", "length", "period")
                out.append((doc_id, [dict(zip(fields, run)) for run in runs],
                            best and dict(zip(fields, best)), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(collapse, COLLAPSED)
