"""Licence notices in documents, matched by a generalised suffix automaton.

The automaton holds every run of words of all licence templates.  A text is
streamed through it once; at each word it gives the longest run of template
words that ends there.  Runs that can't be extended are chained in template
order, and a template is recognised when the chain covers enough of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short phrases that name a licence wherever they stand, as normalised words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Wording of common notices, as normalised words.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software and associated documentation files the software to deal in the software "
           "without restriction",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this "
                "file except in compliance with the license",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the "
           "terms of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 "
                "international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 "
                "international license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
SHORTEST_MATCH = 3  # words of a run that may be chained
WIDEST_GAP = 12  # words of the text between chained runs
ENOUGH = 0.8  # share of a notice that must be covered
FOUND = ("n_words long, n_base long, first_word long, last_word long, "
         "base_labels string, labels string, score double")
# Lower case for A-Z, a space for every other ASCII character that isn't a letter or digit.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class TemplateAutomaton:
    """Generalised suffix automaton over word lists, with the ends of each state's runs."""

    def __init__(self, templates: list[list[bytes]]):
        self.templates = templates
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, set[int]]] = [{}]
        for t, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(t, set()).add(i + 1)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            for t, ends in self.ends[state].items():
                self.ends[self.link[state]].setdefault(t, set()).update(ends)
        #: Templates that stand whole at the end of each state's longest run.
        self.whole: list[list[int]] = [[] for _ in self.step]
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.whole[state] = self.whole[self.link[state]] + [
                t for t, ends in self.ends[state].items()
                if self.length[self.link[state]] < len(templates[t]) <= self.length[state]
                and len(templates[t]) in ends]
        self.words = frozenset(w for words in templates for w in words)

    def _state(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of ``before``'s longest run plus ``word``, cloned if need be."""
        after = self.step[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        clone = self._state(self.length[before] + 1, self.link[after], dict(self.step[after]))
        self.link[after] = clone
        while before >= 0 and self.step[before].get(word) == after:
            self.step[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """End in the text, length and state of the longest run at each known word."""
        state = length = 0
        previous = -1
        for i in [i for i, w in enumerate(words) if w in self.words]:
            if i != previous + 1:
                state = length = 0
            previous, word = i, words[i]
            while word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.step[state][word]
            length += 1
            yield i + 1, length, state


class NoticeScanner:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.labels = [*phrases.values(), *notices]
        self.phrases = len(phrases)
        self.automaton = TemplateAutomaton(
            [t.encode().split() for t in [*phrases, *notices.values()]])

    def runs(self, matches: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The matches worth chaining: long enough, and not extended by the next word."""
        kept, before = [], (0, 0, 0)
        for match in matches:
            if before[1] >= SHORTEST_MATCH and (match[1] <= before[1] or match[0] != before[0] + 1):
                kept.append(before)
            before = match
        return kept + [before] * (before[1] >= SHORTEST_MATCH)

    def covered_shares(self, runs: list[tuple[int, int, int]]) -> dict[int, float]:
        """The largest share of each notice that one chain of runs covers.

        Runs of a chain follow each other in the text and in the notice, with at most
        WIDEST_GAP other words of the text between them.  No word counts twice.
        """
        best: dict[int, float] = defaultdict(float)
        # Per notice, the best chain for each run and place: end in text, end in notice, words.
        chains: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for end, length, state in runs:
            for t, ends in self.automaton.ends[state].items():
                if t < self.phrases:
                    continue
                # Later runs start later, so a chain out of reach now stays so.
                near = [c for c in chains[t] if end - length - c[0] <= WIDEST_GAP]
                longest = [(end, at, max([length] + [
                    words + min(length, at - place, end - last)
                    for last, place, words in near if place < at])) for at in ends]
                chains[t] = near + longest
                share = max(words for _, _, words in longest) / len(self.automaton.templates[t])
                best[t] = max(best[t], share)
        return best

    def scan(self, text: str | None) -> tuple:
        """The values of FOUND for one text."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        automaton, starts, labels = self.automaton, [], set()
        matches = list(automaton.matches(words))
        for end, length, state in matches:
            for t in automaton.whole[state]:
                size = len(automaton.templates[t])
                if t < self.phrases and size <= length:
                    starts.append(end - size)
                    labels.add(self.labels[t])
        shares = self.covered_shares(self.runs(matches))
        every = labels | {self.labels[t] for t, share in shares.items() if share >= ENOUGH}
        score = 1.0 if labels else max(shares.values(), default=0.0)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(labels)), ",".join(sorted(every)), min(1.0, score))


def licence_notices(text: Column, phrases: dict[str, str] | None = None,
                    notices: dict[str, str] | None = None) -> Column:
    """Struct of FOUND: word and phrase counts, first and last phrase, labels and score.

    The score is the covered share of the best-covered template, and 1 where a
    phrase stands.  Null and empty texts have no words, no labels and score 0.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES

    @F.pandas_udf(FOUND)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner(phrases, notices)
        names = [part.split()[0] for part in FOUND.split(", ")]
        for texts in batches:
            found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return column(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", licence_notices(docs["text"]).alias("found")).select(
        "doc_id", "found.*")
