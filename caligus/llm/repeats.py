"""Removal of byte strings that occur more than once, with suffix arrays.

The corpus is cut so that equal strings of the given length meet in one shard. In each such string
the place with the smallest rolling hash is its anchor; neighbouring strings with the same anchor
form a piece. Anchors that occur once are dropped, and equal pieces are kept once, with a note whether there are
more. The pieces of equal anchors are sorted together by their suffixes. A piece with equals enters once, for the
others to meet; that its own strings repeat is known from the note. Where all pieces of an anchor have equals, none
needs the others, so neighbouring ones are joined again before they are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caligus.llm.suffixes import repeated_starts, suffix_array
from caligus.llm.words import chunks, mix, powers, range_hashes, sliding_min, text_bytes
from caligus.session import cut_lineage

ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 20
#: Low bits of a rolling hash that give way to its place; the same in all chunks, so that all choose alike.
PLACE_BITS = 23
#: A place packs a digest of the text (so that rows with the same id stay apart), start and length.
LENGTH_BITS, START_BITS = 10, 31
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def identity(text: str = "text") -> tuple[Column, Column]:
    """(doc, tag) that tell rows of ``documents`` apart: the id, or a digest if it is null, and a short digest."""
    digest = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.coalesce("doc_id", digest), digest.bitwiseAND((1 << 63 - START_BITS - LENGTH_BITS) - 1)


def pieces(docs: DataFrame, length: int) -> DataFrame:
    """Rows (anchor, content, doc, place) for ``docs`` (doc, tag, text)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            data, ends = text_bytes(part.column("text"))
            if len(data) < length:
                continue
            values = _LETTERS[data]
            up, down = powers(len(data) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1])])
            grams = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[: len(data) - ANCHOR_BYTES + 1])
            bits = np.uint64(max(PLACE_BITS, int(len(data)).bit_length()))
            least = sliding_min((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), length - ANCHOR_BYTES + 1)
            sizes = np.maximum(np.diff(ends) - length + 1, 0)
            starts = np.arange(sizes.sum()) + np.repeat(ends[:-1] - np.cumsum(sizes) + sizes, sizes)
            anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            begin, last = starts[first], starts[np.append(first[1:], len(starts)) - 1]
            row = np.searchsorted(ends, begin, "right") - 1
            tag, doc = (part.column(c).to_numpy(zero_copy_only=False)[row] for c in ("tag", "doc"))
            size = last - begin + length
            place = (tag << START_BITS + LENGTH_BITS) | ((begin - ends[row]) << LENGTH_BITS) | (size - length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (grams[anchors[first]].view(np.int64), range_hashes(values, begin, begin + size).view(np.int64), doc, place)],
                ["anchor", "content", "doc", "place"])

    return docs.mapInArrow(run, "anchor long, content long, doc long, place long")


def part_of(place: str, length: int) -> tuple[Column, Column, Column]:
    """(tag, start, size) of a packed place."""
    p = F.col(place)
    return (F.shiftright(p, START_BITS + LENGTH_BITS), F.shiftright(p, LENGTH_BITS).bitwiseAND((1 << START_BITS) - 1),
            p.bitwiseAND((1 << LENGTH_BITS) - 1) + length)


def spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.diff(marked.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)


def repeated_in_shard(parts: list[bytes], twice: list[bool], length: int) -> list[np.ndarray]:
    """For each part, which of its bytes repeated strings cover."""
    texts = [np.frombuffer(x, np.uint8) for x in parts]
    joined = np.zeros(sum(map(len, texts)) + len(texts) + 1, np.uint16)
    begins = np.cumsum([0, *(len(x) + 1 for x in texts)])
    for at, x in zip(begins, texts):
        np.add(x, 2, out=joined[at: at + len(x)], dtype=np.uint16)
        joined[at + len(x)] = 1
    starts = repeated_starts(joined, suffix_array(joined), length)
    starts[: len(joined) - length + 1] &= sliding_min(joined, length) > 1  # none that reaches beyond its part
    for at, x, again in zip(begins, texts, twice):
        if again:
            starts[at: at + len(x) - length + 1] = True
    covered = np.cumsum(starts.astype(np.int32))
    covered[length:] -= covered[:-length].copy()
    return [covered[at: at + len(x)] > 0 for at, x in zip(begins, parts)]


def parts_of_texts(texts: DataFrame, length: int) -> DataFrame:
    """Rows (shard, twice, part, members) for ``texts`` (text, wanted); members are the pieces in a part."""
    member = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])
    schema = pa.schema([("shard", pa.int64()), ("twice", pa.bool_()), ("part", pa.binary()), ("members", pa.list_(member))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, ends = text_bytes(batch.column("text"))
            rows = []
            for at, wanted in zip(ends, batch.column("wanted").to_pylist()):
                group, border = [], -1
                for piece in [*sorted(wanted, key=lambda w: (w["apart"], w["start"])), None]:
                    if group and (piece is None or piece["apart"] or piece["start"] != border):
                        start, end = group[0]["start"], group[-1]["start"] + group[-1]["size"]
                        members = [{"anchor": w["anchor"], "content": w["content"], "start": w["start"] - start, "size": w["size"]} for w in group]
                        rows.append((group[0]["anchor"], group[0]["twice"], data[at + start: at + end].tobytes(), members))
                        group = []
                    if piece:
                        group.append(piece)
                        border = piece["start"] + piece["size"] - length + 1
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts.select("text", "wanted").mapInArrow(
        run, "shard long, twice boolean, part binary, members array<struct<anchor:long,content:long,start:int,size:int>>")


def repeats_of_pieces(parts: DataFrame, length: int) -> DataFrame:
    """Rows (anchor, content, borders): start, end, start, ... of the bytes of a piece that repeated strings cover."""
    def solve(rows: list[tuple]) -> pa.RecordBatch:
        found = []
        for row, covered in zip(rows, repeated_in_shard([r[2] for r in rows], [r[1] for r in rows], length) if rows else []):
            for m in row[3]:
                borders = np.stack(spans(covered[m["start"]: m["start"] + m["size"]]), axis=1).ravel()
                if len(borders):
                    found.append((m["anchor"], m["content"], borders))
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                                          ["anchor", "content", "borders"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        yield solve(held)

    return parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "anchor long, content long, borders array<int>")


def repeated_bytes(docs: DataFrame, length: int) -> DataFrame:
    """Rows (doc, tag, borders): per document with repeats, the borders of the bytes they cover, unmerged."""
    cut = cut_lineage(pieces(docs, length), "pieces")
    shared = cut_lineage(cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    cut = cut_lineage(cut.join(shared, "anchor"), "shared-pieces")
    distinct = cut.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("at"))
    mixed = distinct.groupBy("anchor").agg((F.min("n") == 1).alias("apart"))
    distinct = distinct.join(mixed, "anchor").select("anchor", "content", (F.col("n") > 1).alias("twice"), "apart", "at.doc", "at.place")
    tag, start, size = part_of("place", length)
    piece = F.struct("anchor", "content", "twice", "apart", start.cast("int").alias("start"), size.cast("int").alias("size"))
    wanted = distinct.groupBy("doc", tag.alias("tag")).agg(F.collect_list(piece).alias("wanted"))
    parts = parts_of_texts(docs.join(wanted, ["doc", "tag"]), length)
    found = repeats_of_pieces(parts, length)
    moved = F.transform("borders", lambda b: b + start.cast("int"))
    return cut.join(found, ["anchor", "content"]).select("doc", tag.alias("tag"), moved.alias("borders")).groupBy("doc", "tag").agg(
        F.flatten(F.collect_list("borders")).alias("borders"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Rows (doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256), one for each row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the texts
    as they came, the same text included. ``kept`` is the rest of the UTF-8 bytes, ``n_spans`` the
    number of unbroken runs removed. Null texts are empty. Repeated rows repeat each other's text,
    so all of it goes if it is long enough.
    """
    doc, tag = identity()
    texts = docs.select("doc_id", doc.alias("doc"), tag.alias("tag"), F.coalesce("text", F.lit("")).alias("text"))
    found = cut_lineage(repeated_bytes(texts.select("doc", "tag", "text").where(F.octet_length("text") >= length), length), "repeated-bytes")
    joined = texts.join(found, ["doc", "tag"], "left").select("doc_id", "text", "borders")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                            ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
        for part in chunks(batches, "text"):
            data, ends = text_bytes(part.column("text"))
            rows = []
            for i, borders in enumerate(part.column("borders")):
                raw, runs = data[ends[i]: ends[i + 1]], 0
                kept = raw
                if borders.is_valid:
                    edges = borders.values.to_numpy()
                    depth = np.bincount(edges[::2], minlength=len(raw) + 1) - np.bincount(edges[1::2], minlength=len(raw) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    kept, runs = raw[~gone], len(spans(gone)[0])
                kept = kept.tobytes()
                rows.append((kept, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(list(c), f.type) for c, f in zip(zip(*rows), list(schema)[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], schema=schema)

    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
