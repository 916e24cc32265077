"""BPE against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelterlake.llm.bpe import decode, encode, token_digests

TEXTS = [
    None, "", "   ", "Hello, World!! It's 12 o'clock.", "a<|endoftext|>b <|startoftext|>", "ΑΣ é ́x \x1c\x85 \xa0a 你好 İstanbul",
    "ñ" * 3000 + "z", "x" * 5000, "word " * 300_000, "\r\n \x0b\t", "Été, ÉTÉ%%% ²³ ǅ",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_text_as_the_library(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in decode(encode(docs, tokenizer_file), tokenizer_file).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, tokenizer_file):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
