"""Documents packed into training sequences of one length, by harmonic packing.

A document of at most a k-th of a sequence, but more than a (k+1)-th, is of class k, and k documents of
a class share a sequence. So every worker fills sequences on its own, without searching for room. What
harmonic packing leaves free is filled too: the emptiest sequences are taken apart, and their documents,
cut where needed, fill the gaps of the others. The rest of a block goes to sequences whose
lengths are powers of two. Nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

from caligus.llm.bpe import ship
from caligus.llm.encoding import library_encoder
from caligus.llm.words import chunks, joined, ranges

#: Bytes of text that are packed together.
BLOCK_BYTES = 8 << 20


class Pieces(NamedTuple):
    """Parts of documents and where they lie: arrays of one length."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack(lengths: np.ndarray, capacity: int) -> Pieces:
    """Pieces of documents of these lengths (one token at least each), ordered by sequence and offset.

    Every sequence is full, but for the last few: their lengths are falling powers of two.
    """
    whole, rest = np.divmod(lengths, capacity)
    full = int(whole.sum())
    long = np.repeat(np.arange(len(lengths)), whole)
    parts = [(long, ranges(np.zeros(len(whole), np.int64), whole) * capacity, np.full(full, capacity), np.arange(full), np.zeros(full, np.int64))]

    left = np.flatnonzero(rest)
    share = capacity // rest[left]  # the class: so many of its documents fit into one sequence
    order = np.argsort(share, kind="stable")
    left, share = left[order], share[order]
    first = np.searchsorted(share, share)
    begins = (np.arange(len(left)) - first) % share == 0 if len(left) else np.zeros(0, bool)
    bin_of = np.cumsum(begins) - 1
    filled = np.bincount(bin_of, rest[left], minlength=int(begins.sum())).astype(np.int64)

    kept = int(rest.sum()) // capacity  # so many sequences the documents can fill
    rank = np.empty(len(filled), np.int64)
    rank[np.argsort(-filled, kind="stable")] = np.arange(len(filled))
    stays = rank[bin_of] < kept
    mine = np.flatnonzero(stays)
    before = np.cumsum(rest[left]) - rest[left]
    offset = before - before[np.flatnonzero(begins)][bin_of] if len(left) else before
    parts.append((left[mine], (lengths - rest)[left[mine]], rest[left[mine]], full + rank[bin_of[mine]], offset[mine]))

    used = np.zeros(kept, np.int64)
    used[rank[rank < kept]] = filled[rank < kept]
    over = int(rest.sum()) - kept * capacity
    tails = np.array([1 << b for b in reversed(range(over.bit_length())) if over >> b & 1], np.int64)
    room = np.concatenate([capacity - used, tails])
    from_ = np.concatenate([used, np.zeros(len(tails), np.int64)])
    loose = left[~stays]
    ends, gaps = np.cumsum(rest[loose]), np.cumsum(room)
    cuts = np.union1d(ends, gaps)
    cuts = cuts[cuts > 0]
    at = np.concatenate([[0], cuts[:-1]]) if len(cuts) else cuts
    document, gap = np.searchsorted(ends, at, "right"), np.searchsorted(gaps, at, "right")
    within = at - (ends - rest[loose])[document]
    parts.append((loose[document], (lengths - rest)[loose[document]] + within, cuts - at, full + gap, from_[gap] + at - (gaps - room)[gap]))

    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)]
    order = np.lexsort((columns[4], columns[3]))
    return Pieces(*(c[order] for c in columns))


def pack_documents(docs: DataFrame, vocabulary: str, end_token: int, capacity: int = 4096) -> DataFrame:
    """Rows (doc_id, start, length, doc_tokens, sequence_id, offset, tokens), one per piece of a document.

    A document's tokens are those of its text and ``end_token``; null and empty texts have that one
    only. ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers. Pieces of a sequence
    follow each other without gaps from offset 0. Rows with equal or null ids are documents of their own.
    A row is never held with more than a block of others, whatever the size of the table.
    """
    name = ship(docs, vocabulary)
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(SparkFiles.get(name))
        sequence = TaskContext.get().partitionId() << 36
        for part in joined(chunks(batches, "text"), BLOCK_BYTES):
            ids = encode(part.column("text"))
            values = np.insert(ids.values, ids.first[1:], end_token).astype("<u4")
            first = ids.first + np.arange(len(ids.first))
            lengths = np.diff(first)
            found = pack(lengths, capacity)
            tokens = values[ranges(first[found.document] + found.start, found.length)]
            ends = np.append(0, np.cumsum(found.length) * 4)
            tokens = pa.Array.from_buffers(pa.large_binary(), len(found.start), [None, pa.py_buffer(ends), pa.py_buffer(tokens)])
            columns = [part.column("doc_id").take(pa.array(found.document)), found.start, found.length, lengths[found.document],
                       sequence + found.sequence, found.offset, tokens.cast(pa.binary())]
            out = pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)
            yield from (out.slice(i, 4096) for i in range(0, out.num_rows, 4096))
            sequence += int(found.sequence[-1]) + 1

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
