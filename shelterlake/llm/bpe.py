"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from shelterlake.llm.storage import read_table

CHARS_AT_ONCE = 1 << 20
# Remembered words are forgotten by halves, the longest unused first, once they take about so many bytes.
BYTES_REMEMBERED = 80 << 20
BYTES_FOR_A_WORD = 250

MARKS = ",.;:!?%$#*&|"
# Byte-level vocabularies write visible bytes as themselves and the others as the characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class Codec(dict):
    """Token ids of text between two spaces, as little-endian 32-bit numbers, remembered by that text.

    Two kinds of certain cuts keep the work small. White space lies in no
    token, so words are encoded one by one. Inside a word, two neighbouring
    bytes that are neighbours in no token of the vocabulary can't be merged,
    so a very long run is encoded in fragments; only its last fragment takes
    the vocabulary's end-of-word forms.

    Serves BPE tokenizer definitions whose pre-tokenizer drops white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.size = 0
        parts = json.loads(definition)
        model = parts["model"]
        ending = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.tokenizer = Tokenizer.from_str(definition)
        self.within = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=ending) if ending else self.within
        self.neighbours = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(ending))}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.letters_and_marks = re.compile("(?!)")
        size = self.tokenizer.get_vocab_size()
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        whole = self.tokenizer.encode("one two", add_special_tokens=False).ids
        if model["type"] != "BPE" or b"".join(map(self._encode, ("one", "two"))) != np.array(whole, "<u4").tobytes():
            raise ValueError("the tokenizer isn't a BPE that drops white space")
        by_library = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts_apart = all(by_library(f"ÉTÉ{m}") == self._letters("été") + by_library(m) for m in MARKS)
        if parts_apart:
            self.letters_and_marks = re.compile(rf"([^\W\d_]+)([{re.escape(MARKS)}]*)")

    def _letters(self, word: str) -> bytes:
        return np.array(self._merge(word.encode().decode("latin-1").translate(BYTE_LETTERS)), "<u4").tobytes()

    def _merge(self, piece: str) -> list[int]:
        """Ids of one piece of the pre-tokenizer, encoded in fragments between the certain cuts."""
        cuts = [0, *(i for i, pair in enumerate(pairwise(piece), 1) if pair not in self.neighbours), len(piece)]
        ids: list[int] = []
        for start, end in pairwise(cuts):
            model = self.last if end == len(piece) else self.within
            ids += [token.id for token in model.tokenize(piece[start:end])]
        return ids

    def _encode(self, word: str) -> bytes:
        # Where the vocabulary ignores case and keeps letters and marks apart, Latin words take a short way.
        if plain := self.letters_and_marks.fullmatch(word):
            letters, marks = plain[1].lower(), plain[2]
            if letters.isalpha() and max(letters) < "\u0250":
                return self._letters(word) if word == letters else self[letters] + self[marks]
        ids: list[int] = []
        for part in filter(None, self.special_pattern.split(word)):
            if part in self.special:
                ids.append(self.special[part])
                continue
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                ids += self._merge(piece)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        self.size += BYTES_FOR_A_WORD + len(word) + len(ids)
        if self.size > BYTES_REMEMBERED // 2:
            self.older, self.size = dict(self), 0
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, about a million characters at a time; null counts as empty."""
        done, text, start = [], (text or "").replace("\n", " ").replace("\t", " "), 0
        while start < len(text):
            end = text.find(" ", start + CHARS_AT_ONCE)
            end = len(text) if end < 0 else end
            done.append(b"".join(map(self.__getitem__, text[start:end].split(" "))))
            start = end
        return b"".join(done)

    def decode(self, ids: bytes | None) -> str:
        """The text of ids that ``encode`` has given."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, numbers))


@lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its texts, as binary little-endian unsigned 32-bit numbers.

    ``tokenizer_file`` is read where the job is started and sent to the
    executors. Null and empty texts have no ids.
    """
    definition = df.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(definition.value)
        for texts in batches:
            yield pd.Series([codec.encode(t) for t in texts], dtype=object)

    return df.withColumn(ids, ids_of(text))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the texts of the token ids that ``encode`` has given; null ids count as none."""
    definition = df.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(definition.value)
        for numbers in batches:
            yield pd.Series([codec.decode(n) for n in numbers], dtype=object)

    return df.withColumn(text, text_of(ids))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text, encoded and decoded again.

    Null texts count as empty, repeated rows are encoded each, and an empty
    table gives an empty result. One text at a time is encoded, decoded and
    digested, so that only digests leave the Python workers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition.value)

        def of(text: str | None) -> tuple[int, str, str]:
            ids = codec.encode(text)
            return len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()

        for texts in batches:
            yield pd.DataFrame(map(of, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
