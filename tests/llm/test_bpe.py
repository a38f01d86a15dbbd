"""Encoding against the tokenizers library, and the round trip."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lapsewatch.llm.bpe import (VOCABULARY_FILE, ByteBpe, decoded_text, encode_documents,
                                read_definition, token_digests)
from tests.conftest import data_dir

# Made up for the test: white space of all kinds, contractions, scripts, special tokens.
ODD_TEXTS = [
    "", " ", "\n\n  x", "it's we'll I'M 'tis", "a b c\x85d\x1ce", "​‍ mixed﻿",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "x" * 3000, "ab" * 2000,
    "日本語 и кириллица ½ ² Ⅷ ٣", "é 👩‍👩‍👧 \U0001f600\U0001f600", "\x00\x01\x7f", "\t\tif (a):\r\n    b()",
]


@pytest.fixture(scope="module")
def both():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Tokenizer.from_file(path), ByteBpe(read_definition())


def test_equals_the_library_on_odd_and_random_texts(both):
    library, own = both
    rng = random.Random(5)
    alphabet = "abe  '\n\t.1é漢½  s"
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, repr(text)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_single_characters_split_alike(both):
    library, own = both
    for start in range(0, 0x3000, 64):
        chars = [chr(c) for c in range(start, start + 64) if not 0xD800 <= c < 0xE000]
        for text in ("a" + c + "1 " + c + c for c in chars):
            assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_cut_ids_decode_with_replacement(both):
    library, own = both
    ids = own.encode("漢字").tolist()[:-1]
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (2, "", "k"), (3, "a b", "k")],
                                 "doc_id long, text string, token_ids string")
    rows = {r.doc_id: (r.token_ids, r.decoded_text) for r in encode_documents(docs).collect()}
    assert rows[1] == rows[2] == ([], "")
    assert rows[3][1] == "a b"
    stored = spark.createDataFrame([([10, 11],), (None,)], "ids array<int>")
    texts = stored.select(decoded_text(spark, stored.ids, read_definition()).alias("t")).collect()
    assert [r.t for r in texts] == ["+,", ""]
    assert encode_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document_decodes_to_its_text(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digests = token_digests(spark, folder)
    assert digests.count() == docs.count()
    wrong = digests.join(docs, "doc_id").where(
        "decoded_sha256 != sha2(coalesce(text, ''), 256)")
    assert wrong.count() == 0
