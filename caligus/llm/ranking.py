"""Ranked lexical search: the documents that fit each of a set of query texts best.

A document's score is the sum, over the query's terms, of the term's weight (rarer terms weigh more)
times its impact in the document (more occurrences count more, in long documents less). Both are whole
numbers. The terms of a tile of queries form a compact vocabulary; queries by vocabulary times vocabulary by
documents is a dense product, which BLAS computes in float64. Vocabulary tiles are cut so that no sum can
reach 2**53, where float64 would start to round, so scores are exact and equal scores are true ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caligus.llm.decontamination import bit_table, in_table, table_places
from caligus.llm.words import PUNCTUATION, Words, chunks, words_of
from caligus.session import cut_lineage

#: Impacts are below this number.
MOST_IMPACT = 1_000_000
#: Query terms that are sent to tasks at once; more go in further blocks.
BLOCK_TERMS = 1_000_000
TILE_QUERIES, TILE_TERMS, TILE_DOCUMENTS = 512, 1024, 2048


class Tile(NamedTuple):
    """Weights of some queries (rows) for some terms (columns, by place in the block's vocabulary)."""

    queries: slice
    terms: np.ndarray
    weights: np.ndarray


def counted(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each kept term of each row."""
    rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    hashes = words.hashes[keep]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])[: max(0, len(rows) - 1)])[: len(rows)])
    return rows[new], hashes[new], np.diff(np.append(new, len(rows)))


def term_lists(texts: DataFrame, key: str, table: np.ndarray | None = None) -> DataFrame:
    """Rows (key, n_terms, terms, times, places): all terms counted, but only those the table knows are listed."""
    names = [key, "n_terms", "terms", "times"] + ([] if table is not None else ["places"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = words_of(part.column("text"), PUNCTUATION)
            keep = np.ones(len(words.hashes), bool) if table is None else in_table(table, words.hashes)
            rows, hashes, times = counted(words, keep)
            ends = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32())
            columns = [part.column(key), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))),
                       pa.ListArray.from_arrays(ends, pa.array(times))]
            if table is None:
                columns.append(pa.ListArray.from_arrays(pa.array(ends.to_numpy() * 2, pa.int32()), pa.array(table_places(hashes).T.ravel())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"{key} long, n_terms long, terms array<long>, times array<long>" + ("" if table is not None else ", places array<long>")
    return texts.select(key, "text").where(F.col(key).isNotNull()).mapInArrow(run, schema)


def tiles(query: np.ndarray, place: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Dense tiles of the weights given as (query, place in the vocabulary, weight), ordered by query."""
    out = []
    for low in range(0, int(query.max(initial=-1)) + 1, TILE_QUERIES):
        mine = slice(*np.searchsorted(query, [low, low + TILE_QUERIES]))
        terms, column = np.unique(place[mine], return_inverse=True)
        size = int(query[mine].max(initial=low - 1)) - low + 1
        most = np.zeros(len(terms), np.int64)
        np.maximum.at(most, column, weight[mine])
        start = 0
        while start < len(terms):
            sums = np.cumsum(most[start: start + TILE_TERMS].astype(np.float64)) * MOST_IMPACT
            stop = start + max(1, int(np.searchsorted(sums, 2.0 ** 53)))
            exact = sums[stop - start - 1] < 2.0 ** 53  # else one term alone is too heavy for float64
            dense = np.zeros((size, stop - start), np.float64 if exact else np.int64)
            here = (column >= start) & (column < stop)
            dense[query[mine][here] - low, column[here] - start] = weight[mine][here]
            out.append(Tile(slice(low, low + size), terms[start:stop], dense))
            start = stop
    return out


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k best documents of each item, all with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z folded. Null and empty texts have
    none, so they neither find nor are found, and don't count as documents. Equal scores rank by doc_id.
    Rows without an id are left out; a repeated item counts once, a repeated document as often as it occurs.
    """
    asked = cut_lineage(term_lists(items.dropDuplicates(["item_id"]), "item_id"), "search-items")
    listed = cut_lineage(term_lists(docs, "doc_id", bit_table(asked)), "search-documents")
    size = listed.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("length")).first()
    count, length = size["n"], size["length"] or 1
    spread = listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    terms = asked.select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("t")).select("item_id", "t.terms", "t.times")
    weighed = terms.join(spread, terms["terms"] == spread["term"]).select(
        "item_id", "term", (F.col("times") * F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))).alias("weight"))
    weighed = cut_lineage(weighed, "search-weights")
    blocks = max(1, -(-weighed.count() // BLOCK_TERMS))
    found = None
    for block in range(blocks):  # each holds about BLOCK_TERMS rows, whatever the number of items
        rows = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        part = search_block(listed, rows, count, length, k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_block(listed: DataFrame, weighed: pa.Table, count: int, length: int, k: int) -> DataFrame:
    """Rows (item_id, doc_id, score): each task's k best documents of each item of a block."""
    ids, query = np.unique(weighed.column("item_id").to_numpy(), return_inverse=True)
    vocabulary, place = np.unique(weighed.column("term").to_numpy(), return_inverse=True)
    order = np.argsort(query, kind="stable")
    query, place, weight = query[order], place[order], weighed.column("weight").to_numpy()[order]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = tiles(query, place, weight)
        top = [np.zeros(0, np.int64)] * 3  # item, document and score
        least = np.ones(len(ids), np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows if len(ids) else 0, TILE_DOCUMENTS):
                part = batch.slice(low, TILE_DOCUMENTS)
                scores = tile_scores(part, vocabulary, parts, len(ids), count, length)
                item, at = np.nonzero(scores >= least[:, None])
                new = [item, part.column("doc_id").to_numpy()[at], scores[item, at]]
                item, document, score = (np.concatenate(x) for x in zip(top, new))
                order = np.lexsort((document, -score, item))
                rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                order = order[rank < k]
                top = [item[order], document[order], score[order]]
                last = rank[rank < k] == k - 1
                least[top[0][last]] = top[2][last]
        yield pa.RecordBatch.from_arrays([pa.array(ids[top[0]]), *map(pa.array, top[1:])], ["item_id", "doc_id", "score"])

    return listed.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "times").mapInArrow(run, "item_id long, doc_id long, score long")


def tile_scores(part: pa.RecordBatch, vocabulary: np.ndarray, parts: list[Tile], queries: int, count: int, length: int) -> np.ndarray:
    """Score of every query (rows) in every document of the batch (columns)."""
    terms, times = part.column("terms"), part.column("times").flatten().to_numpy()
    rows = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    place = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
    known = vocabulary[place] == terms
    rows, place, times = rows[known], place[known], times[known]
    norm = 75 + 25 * part.column("n_terms").to_numpy() * count // length
    impact = 1_000_000_000 * times // (1000 * times + 12 * norm[rows])
    scores = np.zeros((queries, part.num_rows), np.int64)
    column = np.full(len(vocabulary), -1)
    for tile in parts:
        column[tile.terms] = np.arange(len(tile.terms))
        at = column[place]
        here = at >= 0
        dense = np.zeros((len(tile.terms), part.num_rows), tile.weights.dtype)
        dense[at[here], rows[here]] = impact[here]
        scores[tile.queries] += (tile.weights @ dense).astype(np.int64)
        column[tile.terms] = -1
    return scores
