"""Benchmark items that occur in documents, found by greedy string tiling.

Runs of five words that a document shares with an item make the two a candidate pair. The longest
run of words they have in common is marked first, then the longest of what is still free in both,
and so on. An item counts as leaked if the marked runs cover most of it, in whatever order they come.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.llm.words import PUNCTUATION, chunks, mix, range_hashes, shingles, words_of
from caligus.session import cut_lineage

SEED_WORDS = 5
#: Size of the bit table through which documents' seeds are sifted; a fixed 2 MB for any benchmark.
TABLE_BITS = 24


def tile(document: np.ndarray, item: np.ndarray, shortest: int = 3) -> list[tuple[int, int, int]]:
    """(start in the document, start in the item, length) of each marked run, longest first.

    Both are word hashes. Common runs are found by the rolling hash of ``shortest`` words.
    """
    if min(len(document), len(item)) < shortest:
        return []
    here, there = (range_hashes(x, s := np.arange(len(x) - shortest + 1), s + shortest) for x in (document, item))
    order = np.argsort(there, kind="stable")
    low, high = (np.searchsorted(there[order], here, side) for side in ("left", "right"))
    count = high - low
    at = np.repeat(np.arange(len(here)), count)
    to = order[np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
    line = np.lexsort((at, to - at))
    at, to = at[line], to[line]
    first = np.flatnonzero(np.diff(at, prepend=-9) * (np.diff(to - at, prepend=len(document) * -9) == 0) != 1)
    queue = [(-int(n) - shortest + 1, int(to[i]), int(at[i])) for i, n in zip(first, np.diff(np.append(first, len(at))))]
    heapify(queue)
    free, unused, found = bytearray(b"\1" * len(document)), bytearray(b"\1" * len(item)), []
    while queue:
        size, j, i = heappop(queue)
        open_ = [a & b for a, b in zip(free[i: i - size], unused[j: j - size])]
        if all(open_):
            found.append((i, j, -size))
            free[i: i - size] = unused[j: j - size] = bytes(-size)
            continue
        for part in bytes(open_).split(b"\0"):  # what is left of the run goes back into the queue
            if len(part) >= shortest:
                k = bytes(open_).find(part)
                heappush(queue, (-len(part), j + k, i + k))
                open_[k: k + len(part)] = bytes(len(part))
    return found


def table_places(seeds: np.ndarray) -> np.ndarray:
    """The two places of each seed in the bit table."""
    return np.stack([seeds >> np.uint64(64 - TABLE_BITS), mix(seeds) >> np.uint64(64 - TABLE_BITS)]).astype(np.int64)


def bit_table(known: DataFrame) -> np.ndarray:
    """The table with the bits set that the array column ``places`` names."""
    places = known.select(F.explode("places").alias("p"))
    bits = places.groupBy(F.shiftright("p", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(p & 31 as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 5), "<u4")  # at most this many rows came
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def in_table(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Whether the table may know each seed; it is never wrong about one that it knows."""
    first, second = table_places(seeds)
    return ((table[first >> 3] >> (first & 7)) & (table[second >> 3] >> (second & 7)) & 1).astype(bool)


def item_seeds(items: DataFrame) -> DataFrame:
    """Rows (item_id, words, seeds, places) of the benchmark."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), PUNCTUATION)
            seeds, whole = shingles(words, SEED_WORDS)
            rows = []
            for i in range(part.num_rows):
                a, b = words.first[i], words.first[i + 1]
                own = seeds[a:b][whole[a:b]]
                rows.append((words.hashes[a:b].view(np.int64), np.unique(own).view(np.int64), np.unique(table_places(own))))
            columns = [pa.array(list(x), pa.list_(pa.int64())) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), *columns], ["item_id", "item_words", "seeds", "places"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, item_words array<long>, seeds array<long>, places array<long>")


def documents_with_seeds(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Rows (doc_id, words, seeds) of the documents with a seed that the bit table has."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), PUNCTUATION)
            seeds, whole = shingles(words, SEED_WORDS)
            hit = np.flatnonzero(whole & in_table(table, seeds))
            rows = np.searchsorted(words.first, hit, "right") - 1
            some, at = np.unique(rows, return_index=True)
            own = [np.unique(s).view(np.int64) for s in np.split(seeds[hit], at[1:])] if len(some) else []
            said = [words.hashes[words.first[i]: words.first[i + 1]].view(np.int64) for i in some]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(some)), pa.array(said, kind), pa.array(own, kind)],
                                             ["doc_id", "words", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, words array<long>, seeds array<long>")


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.6, shortest: int = 3) -> DataFrame:
    """Rows (doc_id, item_id, coverage, tiles) for each item that a document covers to that share.

    ``tiles`` are (doc_word, item_word, words), longest first. Words are runs of letters and digits,
    A-Z folded. Items of fewer than five words, null texts and rows without an id have no leaks;
    repeated rows of an id count once.
    """
    known = cut_lineage(item_seeds(items.where("item_id is not null")).dropDuplicates(["item_id"]), "benchmark-seeds")
    found = cut_lineage(documents_with_seeds(docs.where("doc_id is not null"), bit_table(known)), "seeded-documents")
    seeds = known.select("item_id", F.explode("seeds").alias("seed"))
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "item_id").distinct()
    pairs = pairs.join(found.select("doc_id", "words"), "doc_id").join(known.select("item_id", "item_words"), "item_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))
        for batch in batches:
            shares, tiles = [], []
            for words, item in zip(batch.column("words"), batch.column("item_words")):
                item = item.values.to_numpy().view(np.uint64)
                runs = tile(words.values.to_numpy().view(np.uint64), item, shortest)
                shares.append(sum(n for _, _, n in runs) / len(item))
                tiles.append([{"doc_word": i, "item_word": j, "words": n} for i, j, n in runs])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64()), pa.array(tiles, kind)],
                                             ["doc_id", "item_id", "coverage", "tiles"])

    schema = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"
    tiled = pairs.select("doc_id", "item_id", "words", "item_words").mapInArrow(run, schema)
    return tiled.where(F.col("coverage") >= coverage).dropDuplicates(["doc_id", "item_id"])


def drop_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.6) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, items, coverage).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
