"""Near-duplicate documents by SimHash fingerprints.

The fingerprint of a text has 64 bits; a bit is set if more than half of the text's word
shingles have it set in their XXH64 hash (seed 42). Two documents are linked if their
fingerprints differ in few bits, and a group is what links connect.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.llm.components import connected_components
from caligus.llm.words import chunks
from caligus.session import cut_lineage

SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(part, SEED) for part in map(b" ".join, parts)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, fp): the 64 bits as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            bits = np.array([simhash(text, shingle) for text in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def block_keys(distance: int, blocks: int) -> list[tuple[int, int]]:
    """(number, mask) of each choice of blocks that a close pair may have in common.

    Differing bits touch at most ``distance`` of the blocks, so the other ones are equal.
    """
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [(k, sum(chosen)) for k, chosen in enumerate(combinations(masks, blocks - distance))]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one that the links a-b connect it with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[: len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            keep = label != np.arange(len(nodes))
            return nodes[keep], nodes[label[keep]]
        label = new


def close_links(key: np.ndarray, fp: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the nodes of equal keys whose fingerprints are close.

    Rows are sorted by key. Pairs are compared but not kept: they are merged into a forest.
    """
    left, right, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    at, lag = np.arange(len(key)), 0
    while True:
        lag += 1
        at = at[at < len(key) - lag]
        at = at[key[at] == key[at + lag]]
        if not len(at):
            return forest(np.concatenate(left), np.concatenate(right))
        near = at[np.bitwise_count(fp[at] ^ fp[at + lag]) <= distance]
        left.append(node[near])
        right.append(node[near + lag])
        held += len(near)
        if held > 1 << 21:
            a, b = forest(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0


def block_links(distinct: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links (a, b) between the nodes of ``distinct`` (fp, node) that share a choice of blocks."""
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
                     for k, m in block_keys(distance, blocks)))
    rows = distinct.select(F.explode(keys).alias("key"), "fp", "node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            rest = [x[last:] for x in now]
            a, b = close_links(now[0][:last], now[1][:last].view(np.uint64), now[2][:last], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if rest is not None:
            a, b = close_links(rest[0], rest[1].view(np.uint64), rest[2], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for ``docs`` (doc_id, text).

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id that links reach.
    Null and empty texts have the fingerprint zero and are linked like others. Rows without a
    doc_id stay, and get the component of their fingerprint if another row has an id. Equal
    fingerprints are merged before any comparison, so large groups of copies cost one row.
    """
    prints = cut_lineage(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    links = block_links(nodes.where("node is not null"), distance)
    groups = nodes.join(connected_components(links), "node", "left")
    groups = groups.select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                            "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The document of each group with the smallest doc_id; all columns stay as they are.

    Rows without a doc_id belong to no group and stay.
    """
    groups = simhash_groups(docs, shingle, distance)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
