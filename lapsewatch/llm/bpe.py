"""Byte-level BPE encoding and decoding.

A text is cut into pieces by the tokenizer's split pattern.  Each piece starts
as a doubly linked list of byte symbols; a priority queue holds the ranks of
the merges that are possible now, the lowest rank is applied first, and queue
entries whose symbols have changed since are skipped as stale.  Decoding joins
the byte strings of the vocabulary.

Null texts encode to no tokens.  The empty text encodes to no tokens and
decodes to the empty text.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONG_SPACE = regex.compile(r"\s \s|^ | $")
# Encoded words in a generation of a Python worker's memory; two take about 100 MB.
CACHED_WORDS = 200_000
# Documents whose tokens and decoded texts a worker holds before it hands them on.
ROWS = 256


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Cache(dict):
    """Remembers what ``compute`` gives for each key, for keys used of late.

    ``age`` starts a new generation.  Keys of the one before are taken over when
    they are asked for again; older ones are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.before = compute, {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.pop(key, None)
        self[key] = value = self.compute(key) if value is None else value
        return value

    def age(self) -> None:
        self.before = dict(self)
        self.clear()


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary (a tokenizer's JSON text)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, as_byte = parsed["model"], printable_bytes()
        vocabulary = model["vocab"]
        strings = {i: bytes(as_byte[c] for c in token) for token, i in vocabulary.items()}
        self.byte_ids = [0] * 256
        for char, byte in as_byte.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = [(vocabulary[a], vocabulary[b]) for a, b in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        strings |= {i: content.encode() for content, i in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words, self.others = _Cache(self.word), _Cache(self.merge)

    def merge(self, piece: str) -> bytes:
        """Packed token ids of one piece, by ranked merges over a linked symbol list."""
        symbols = list(map(self.byte_ids.__getitem__, piece.encode()))
        end, rank_of = len(symbols), self.ranks.get
        # The rank of the merge that can start at each symbol now, if any.
        ranks = list(map(rank_of, zip(symbols, symbols[1:]))) + [None]
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            first = heapq.heappop(queue)
            rank, left = first >> 32, first & 0xFFFFFFFF
            if ranks[left] != rank:
                continue  # stale: this symbol or the next one was merged since
            right = after[left]
            symbols[left], symbols[right], ranks[right] = self.merged[rank], -1, None
            after[left] = right = after[right]
            ranks[left] = None
            if right < end:
                before[right] = left
                ranks[left] = rank = rank_of((symbols[left], symbols[right]))
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | left)
            if (previous := before[left]) >= 0:
                ranks[previous] = rank = rank_of((symbols[previous], symbols[left]))
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | previous)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def word(self, word: str) -> bytes:
        """Packed token ids of a space and ``word``, whose marks are encoded apart."""
        first, *rest = PIECES.findall(" " + word)
        if not rest:
            return self.merge(first)
        known = self.words[first[1:]] if len(first) > 1 and first[0] == " " else self.others[first]
        return known + b"".join(map(self.others.__getitem__, rest))

    def pieces(self, text: str) -> bytes:
        """Token ids of ordinary text, as packed 32-bit integers."""
        return b"".join(map(self.merge, PIECES.findall(text)))

    def ordinary(self, text: str) -> bytes:
        """Like ``pieces``, a word at a time through the cache.

        Pieces never run across a space that has other text on one side, so
        such spaces cut the text safely; text with longer white space is cut
        by the split pattern alone.
        """
        if LONG_SPACE.search(text):
            return self.pieces(text)
        if len(self.words) > CACHED_WORDS:
            self.words.age()
            self.others.age()
        first, *words = text.split(" ")
        return self.pieces(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; special tokens' strings in the text become their own ids."""
        parts = self.special_split.split(text or "") if self.special_split else [text or ""]
        return np.frombuffer(b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special
            else self.ordinary(part) for part in parts), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def _loaded(definition: str) -> ByteBpe:
    """One tokenizer for each definition and Python worker."""
    if definition not in _LOADED:
        _LOADED[definition] = ByteBpe(definition)
    return _LOADED[definition]


def read_definition(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The tokenizer's JSON text; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoding(spark: SparkSession, text: Column, definition: str) -> Column:
    """Struct of ``token_ids`` of ``text`` and the ``decoded_text`` that they give back.

    The vocabulary (a few MB) is broadcast.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("token_ids array<int>, decoded_text string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _loaded(shared.value)
        for texts in (batch[i:i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            ids = [tokenizer.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decoded_text": pd.Series(
                [tokenizer.decode(i.tolist()) for i in ids], dtype=object)})

    return encode(text)


def decoded_text(spark: SparkSession, ids: Column, definition: str) -> Column:
    """Column of texts that ``ids`` decode to; null ids give the empty text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _loaded(shared.value)
        for rows in batches:
            yield pd.Series([tokenizer.decode(() if r is None else np.asarray(r).tolist()) for r in rows],
                            dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``, replacing columns so named."""
    encoded = docs.withColumn("_encoding", encoding(docs.sparkSession, docs["text"],
                                                    read_definition(folder)))
    return (encoded.withColumn("token_ids", F.col("_encoding.token_ids"))
            .withColumn("decoded_text", F.col("_encoding.decoded_text")).drop("_encoding"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    Lets two tokenizer versions be compared without storing either's output.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256)
        .alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
