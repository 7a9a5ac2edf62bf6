"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases, drops white space
and marks word ends. A word's symbols form a doubly linked list; a priority queue yields the
pair with the best merge rank, and entries whose symbols have changed since are skipped.
Decoding joins the vocabulary's strings, as that file names no decoder.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from caligus.llm.encoding import byte_letters, word_encoder
from caligus.llm.words import chunks, widened


class Codec:
    """Encoder and decoder of one vocabulary; the library only folds letters and splits texts into words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library, model = Tokenizer.from_file(path), spec["model"]
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in chain(self.ids.items(), self.special.items())}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
        self.letters = byte_letters()
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.column = word_encoder(spec, lambda piece: self.word("".join([self.letters[b] for b in piece.encode()])), self.whole)

    def word(self, word: str) -> list[int]:
        """Ids of one word, given with a letter for each of its bytes."""
        ids = [i for c in (*word[:-1], word[-1] + self.end) if (i := self.ids.get(c)) is not None]
        n, merges = len(ids), self.merges
        queue = [(*found, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (found := merges.get((a, b)))]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            _, joined, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = joined, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, ids[k])):
                    heappush(queue, (*found, i, joined, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], joined))):
                heappush(queue, (*found, h, ids[h], joined))
        return [i for i in ids if i >= 0]

    def whole(self, text: str) -> list[int]:
        """Ids of any text; strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += chain.from_iterable(self.word(piece) for piece, _ in self.split(self.normalize(part)))
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; null is empty."""
        return self.column(pa.array([text], pa.string())).values.tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings of the ids, joined by a space."""
        return " ".join(self.strings.take(pa.array(ids, pa.int32())).to_pylist())


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def ship(docs: DataFrame, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with an array column ``token_ids``; a column of that name is replaced.

    Null and empty texts have no tokens. Rows are not moved or merged.
    """
    name = ship(docs, vocabulary)
    docs = docs.drop("token_ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(SparkFiles.get(name)).column
        for part in chunks(batches, "text"):
            ids = encode(part.column("text"))
            ids = pa.ListArray.from_arrays(pa.array(ids.first, pa.int32()), pa.array(ids.values))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(run, widened(docs, "token_ids array<int>"))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text they decode to.

    ``ids_sha256`` is over the decimal ids joined by a space, ``decoded_sha256`` over the decoded
    text in UTF-8, both in lowercase hex. Null and empty texts have no tokens.
    """
    name = ship(docs, vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(SparkFiles.get(name))
        numbers = pa.array(map(str, range(len(coder.strings))))
        for part in chunks(batches, "text"):
            ids = coder.column(part.column("text"))
            digests = []
            for strings in (numbers, coder.strings):
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ids.first, pa.int32()), strings.take(pa.array(ids.values))), " ")
                digests.append(pa.array([hashlib.sha256(text).hexdigest() for text in texts.cast(pa.binary()).to_pylist()], pa.string()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(ids.first)), *digests],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
