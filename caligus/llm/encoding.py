"""Encoding of text columns by a tokenizer that never joins what white space separates.

Texts repeat their words, so each distinct word is encoded once and its ids are copied to wherever it
occurs. A worker remembers the words of earlier rows until there are too many.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from caligus.llm.words import distinct, ranges, text_bytes, words_of

#: Words that a worker remembers at once.
REMEMBERED = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Ids(NamedTuple):
    """Token ids of a chunk of rows; ``values[first[i]:first[i + 1]]`` are those of row i."""

    values: np.ndarray
    first: np.ndarray


class WordEncoder:
    """Encodes text columns with a function that gives the ids of each of a list of words.

    ``sides`` says between which bytes words may be cut further, as for ``words_of``.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = REMEMBERED, sides: np.ndarray | None = None):
        self.encode, self.most, self.sides = encode, most, sides
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.values, self.starts, self.sizes = (np.zeros(1024, kind) for kind in (np.int32, np.int64, np.int64))
        self.used = 0

    def learn(self, hashes: list[int], words: list[str]) -> None:
        ids = self.encode(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        values = np.fromiter((i for word in ids for i in word), np.int32, int(sizes.sum()))
        have, used = len(self.known), self.used
        self.values, self.starts, self.sizes = (
            np.concatenate([a, np.zeros(max(n, len(a)), a.dtype)]) if at + n > len(a) else a
            for a, at, n in ((self.values, used, len(values)), (self.starts, have, len(ids)), (self.sizes, have, len(ids))))
        self.values[used: used + len(values)] = values
        self.starts[have: have + len(ids)] = used + np.cumsum(sizes) - sizes
        self.sizes[have: have + len(ids)] = sizes
        self.known.update(zip(hashes, range(have, have + len(ids))))
        self.used += len(values)

    def __call__(self, column: pa.Array) -> Ids:
        """Ids of every text; nulls and texts of white space alone have none."""
        words = words_of(column, fold=False, sides=self.sides)
        first, kind = distinct(words.hashes)
        if len(self.known) + len(first) > self.most:
            self.forget()
        hashes = words.hashes[first].tolist()
        missing = [i for i, h in enumerate(hashes) if h not in self.known]
        if missing:
            raw = text_bytes(column)[0].tobytes()
            at = first[missing]
            self.learn([hashes[i] for i in missing],
                       [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        slots = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[kind]
        sizes = self.sizes[slots]
        return Ids(self.values[ranges(self.starts[slots], sizes)], np.append(0, np.cumsum(sizes))[words.first])


#: Letters that every version of Unicode knows and folds alike, and words of such letters and ASCII signs.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
ONLY_LETTERS, PLAIN = re.compile(f"[{LETTERS}]+").fullmatch, re.compile(f"[!-~{LETTERS}]+").fullmatch


def word_encoder(spec: dict, piece_ids: Callable[[str], list[int]], whole: Callable[[str], list[int]]) -> WordEncoder:
    """Encoder for a vocabulary that folds letters, drops white space and splits words by a pattern.

    ``piece_ids`` gives the ids of one piece of a word, ``whole`` those of a word with rare letters or with
    a part of a special token in it.
    """
    split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    signs = {c for token in spec["added_tokens"] for c in token["content"] if not c.isalnum()}
    rare = re.compile("[" + re.escape("".join(sorted(signs))) + "]").search if signs else lambda word: None
    # A letter or digit and a sign are never in one piece, but for the apostrophe and special tokens.
    sides = np.array([1 if b < 128 and chr(b).isalnum() else 2 if 32 < b < 127 and chr(b) not in signs | {"'"} else 0 for b in range(256)], np.uint8)
    pieces: dict[str, list[int]] = {}

    def encode(words: list[str]) -> list[list[int]]:
        if len(pieces) > REMEMBERED // 2:
            pieces.clear()
        out: list[list[int]] = []
        for word in words:
            if ONLY_LETTERS(word):
                parts = (word.lower(),)
            elif PLAIN(word) and not rare(word):
                parts = split(word.lower())
            else:
                out.append(whole(word))
                continue
            ids: list[int] = []
            for piece in parts:
                found = pieces.get(piece)
                if found is None:
                    found = pieces[piece] = piece_ids(piece)
                ids = ids + found if ids else found
            out.append(ids)
        return out

    return WordEncoder(encode, sides=sides)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> WordEncoder:
    """Encoder by the ``tokenizers`` library with a vocabulary that folds letters and drops white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    letters, tokenize = byte_letters(), library.model.tokenize
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return word_encoder(spec, lambda piece: [t.id for t in tokenize("".join([letters[b] for b in piece.encode()]))],
                        lambda word: library.encode(word, add_special_tokens=False).ids)
