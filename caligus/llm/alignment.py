"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both encode a space and the text. Where tokens of both end at the same byte, a group ends; tokens whose
bytes overlap are linked. Neither tokenizer joins anything across a single space between words, so each
distinct word with its space is aligned once per worker, as columns of Arrow tables:

* lists of token ids are flattened, with the number of the word each id belongs to;
* running sums of the tokens' bytes give each token's end within its word;
* a full outer join on (word, end) has one row per stretch of bytes between two ends. The next token of
  either side covers the stretch, so every row is a link, and rows found on both sides end a group.

How many documents hold a linked pair is counted per block of documents, and Spark adds the counts up.
Each block then gets back the totals of its own pairs only, so no task ever holds those of the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.llm.bpe import ship
from caligus.llm.encoding import byte_letters
from caligus.llm.words import RangeHasher, _LETTERS, chunks, distinct, joined, ranges, text_bytes, widened
from caligus.session import cut_lineage

BLOCK_BYTES = 2 << 20
#: Words that a worker remembers at once.
REMEMBERED = 150_000
#: Words that the tokenizers get at once; their results take much more room than the ids.
BATCH_WORDS = 10_000
#: Bytes after which a space surely is the only white space: no white-space character starts with them.
_SOLID = np.array([b > 32 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


class Vocabulary(NamedTuple):
    """Bytes of every token id of a tokenizer, end to end."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Vocabulary:
        sizes = np.array([len(t) for t in tokens], np.int64)
        return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)


class Words(NamedTuple):
    """Aligned words: token counts, whether both tokenizers keep the bytes, links, and groups as text."""

    first: np.ndarray
    second: np.ndarray
    groups: np.ndarray
    kept: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    texts: pa.Array


def pieces_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of the column's bytes, and the number of words before each row.

    A word starts after a single space that no other white space follows. Empty rows have none.
    """
    data, ends = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & _SOLID[data[2:]]
    edges = ends[ends < len(data)]
    cut[edges] = False  # the space before a row's text is not part of it
    cut[ends[(ends > 0)] - 1] = False
    opens = np.zeros(len(data) + 1, bool)
    opens[edges] = True
    opens[1:] |= cut
    starts = np.flatnonzero(opens[:-1])
    stops = np.append(starts[1:], len(data))
    stops -= np.append(cut[starts[1:] - 1], False)
    return starts, stops, np.searchsorted(starts, ends)


class Aligner:
    """Encodes words with both tokenizers and aligns the tokens."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
        import sentencepiece
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(first)
        self.library.no_padding()
        self.library.no_truncation()
        self.library.encode_special_tokens = True
        letter = {c: b for b, c in enumerate(byte_letters())}
        with open(first, encoding="utf-8") as file:
            strings = {i: s for s, i in json.load(file)["model"]["vocab"].items()}
        self.first = Vocabulary.of([bytes(letter[c] for c in strings.get(i, "")) for i in range(max(strings) + 1)])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=second)
        self.second = Vocabulary.of([
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.vocab_size())))])
        self.slots: dict[int, int] = {}
        self.known: Words | None = None

    def words(self, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """All known words, the place of each word of the column among them, and the words before each row."""
        starts, ends, rows = pieces_of(column)
        data = text_bytes(column)[0]
        hashes = RangeHasher(_LETTERS[data])(starts, ends)
        first, kind = distinct(hashes)
        if len(self.slots) + len(first) > REMEMBERED:
            self.slots, self.known = {}, None
        new = [i for i, h in enumerate(hashes[first].tolist()) if h not in self.slots]
        if new or self.known is None:
            raw, at = data.tobytes(), first[new]
            texts = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            added = [self.align(texts[i: i + BATCH_WORDS]) for i in range(0, max(1, len(texts)), BATCH_WORDS)]
            have = len(self.slots)
            self.slots.update(zip(hashes[at].tolist(), range(have, have + len(new))))
            parts = zip(*([self.known, *added] if self.known else added))
            self.known = Words(*(np.concatenate(x) if isinstance(x[0], np.ndarray) else pa.concat_arrays(x) for x in parts))
        return self.known, np.fromiter(map(self.slots.__getitem__, hashes[first].tolist()), np.int64, len(first))[kind], rows

    def align(self, words: list[str]) -> Words:
        spaced = [" " + word for word in words]
        ids = [[e.ids for e in self.library.encode_batch_fast(spaced, add_special_tokens=False)], self.pieces.encode(words, num_threads=1)]
        ids = [pa.array(x, pa.list_(pa.int64())) for x in ids]
        raw = np.frombuffer("".join(spaced).encode(), np.uint8)
        sizes = np.fromiter((len(s.encode()) for s in spaced), np.int64, len(spaced))
        kept = np.ones(len(words), bool)
        for side, vocabulary in zip(ids, (self.first, self.second)):
            kept &= same_bytes(side, vocabulary, raw, sizes)
        tables = []
        for side, vocabulary, name in zip(ids, (self.first, self.second), "ab"):
            side = pc.if_else(pa.array(kept), side, pa.scalar([], side.type))
            token = pc.list_flatten(side)
            word = pc.list_parent_indices(side)
            run = pc.cumulative_sum(pa.array(vocabulary.sizes[token.to_numpy()], pa.int64()))
            base = np.cumsum(np.where(kept, sizes, 0)) - sizes
            tables.append(pa.table({"word": word, "end": pc.subtract(run, pa.array(base[word.to_numpy()], pa.int64())), name: token}))
        links = tables[0].join(tables[1], ["word", "end"], join_type="full outer", use_threads=False).sort_by([("word", "ascending"), ("end", "ascending")])
        links = links.combine_chunks()
        word = links.column("word").to_numpy()
        a, b = (pc.fill_null_backward(links.column(x)).to_numpy() for x in "ab")
        both = pc.and_(pc.is_valid(links.column("a")), pc.is_valid(links.column("b"))).to_numpy()
        count = lambda which: np.bincount(word[which], minlength=len(words))
        closed = np.flatnonzero(both)
        sides = [by_group(links.column(x), closed) for x in "ab"]
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        edges = np.append(0, np.cumsum(count(both)))
        return Words(count(links.column("a").is_valid().to_numpy()), count(links.column("b").is_valid().to_numpy()), count(both), kept,
                     np.bincount(word, minlength=len(words)), (a << 32) | b, joined_lists(groups, edges, ";"))


def same_bytes(ids: pa.ListArray, vocabulary: Vocabulary, raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the tokens of each list spell the bytes of its word."""
    token = ids.flatten().to_numpy()
    length = vocabulary.sizes[token]
    word = pc.list_parent_indices(ids).to_numpy()
    total = np.bincount(word, length, minlength=len(sizes)).astype(np.int64)
    same = total == sizes
    mine = same[word]
    spelt = vocabulary.data[ranges(vocabulary.starts[token[mine]], length[mine])]
    there = ranges((np.cumsum(sizes) - sizes)[same], sizes[same])
    wrong = np.repeat(np.flatnonzero(same), sizes[same])[spelt != raw[there]]
    same[wrong] = False
    return same


def joined_lists(texts: pa.Array, edges: np.ndarray, separator: str) -> pa.Array:
    """The texts between each two edges as one text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), texts.cast(pa.large_string())), pa.scalar(separator, pa.large_string()))


def by_group(tokens: pa.ChunkedArray, closed: np.ndarray) -> pa.Array:
    """The ids of each group as text, given the rows at which groups end."""
    some = tokens.is_valid().to_numpy()
    edges = np.append(0, np.cumsum(some)[closed]) if len(closed) else np.zeros(1, np.int64)
    return joined_lists(tokens.drop_null().cast(pa.string()), edges, ",")


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def token_groups(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``docs`` with a column ``token_groups``: ids ``a1,a2|b1;a3|b2,b3`` of tokens that end together.

    Null and empty texts, and those whose bytes a tokenizer doesn't keep, have an empty string.
    """
    names = [ship(docs, path) for path in (first, second)]
    docs = docs.drop("token_groups")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*map(SparkFiles.get, names))
        for part in chunks(batches, "text"):
            texts = grouped(*both.words(part.column("text")))
            yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], [*part.schema.names, "token_groups"])

    return docs.mapInArrow(run, widened(docs, "token_groups string"))


def grouped(known: Words, place: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The groups of each row as text."""
    texts = joined_lists(known.texts.take(pa.array(place)), rows, ";")
    return pc.if_else(pa.array(rows_kept(known, place, rows)), texts, pa.scalar("", texts.type))


def rows_kept(known: Words, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
    lost = np.append(0, np.cumsum(~known.kept[place]))
    return lost[rows[1:]] == lost[rows[:-1]]


BLOCKS = """block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words array<int>,
            pairs array<long>, documents array<long>, sizes array<int>, links array<int>"""


def aligned_blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document its words, as places in its block; per block one row without ``words`` that has the pairs
    linked in it, in how many of its documents each is, and the pairs of each word."""
    names = [ship(docs, path) for path in (first, second)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*map(SparkFiles.get, names))
        block = TaskContext.get().partitionId() << 32
        for part in joined(chunks(batches, "text"), BLOCK_BYTES):
            known, place, rows = both.words(part.column("text"))
            texts = grouped(known, place, rows)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts.to_pylist()]
            good = rows_kept(known, place, rows)
            sizes = np.where(good, np.diff(rows), 0)
            place = place[np.repeat(good, np.diff(rows))]
            edges = np.append(0, np.cumsum(sizes))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x[place]))[edges])) for x in (known.first, known.second, known.groups, known.n_links)]
            used, word = np.unique(place, return_inverse=True)
            own = known.n_links[used]
            pairs, links = np.unique(known.links[ranges((np.cumsum(known.n_links) - known.n_links)[used], own)], return_inverse=True)
            documents = document_counts(np.repeat(np.arange(part.num_rows), sizes), word, own, links, len(pairs))
            n, kinds = part.num_rows, pa.list_(pa.int32())
            rows_of = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(word, pa.int32()))
            none = lambda kind: pa.nulls(n, kind)
            schema = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "words", "pairs", "documents", "sizes", "links"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), part.column("doc_id"), *sums, pa.array(digests), rows_of,
                 none(pa.list_(pa.int64())), none(pa.list_(pa.int64())), none(kinds), none(kinds)], schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.nulls(1, pa.int64()) for _ in range(5)), pa.nulls(1, pa.string()), pa.nulls(1, kinds),
                 *(pa.array([x], kind) for x, kind in ((pairs, pa.list_(pa.int64())), (documents, pa.list_(pa.int64())), (own, kinds), (links, kinds)))],
                schema)
            block += 1

    return docs.select("doc_id", "text").mapInArrow(run, BLOCKS)


def document_counts(document: np.ndarray, word: np.ndarray, sizes: np.ndarray, links: np.ndarray, pairs: int) -> np.ndarray:
    """In how many documents each pair is linked; ``sizes`` and ``links`` are those of the block's words."""
    held = pa.table({"key": document * max(1, len(sizes)) + word}).group_by("key", use_threads=False).aggregate([]).column("key").to_numpy()
    document, word = np.divmod(held, max(1, len(sizes)))
    links = links[ranges((np.cumsum(sizes) - sizes)[word], sizes[word])]
    keys = pa.table({"key": np.repeat(document, sizes[word]) * max(1, pairs) + links}).group_by("key", use_threads=False).aggregate([])
    found = pa.table({"pair": keys.column("key").to_numpy() % max(1, pairs)}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
    out = np.zeros(pairs, np.int64)
    out[found.column("pair").to_numpy()] = found.column("pair_count").to_numpy()
    return out


def compare_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two vocabularies cover the same texts, one row per document.

    ``first`` is a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece`` model that puts a space before
    texts. Columns: doc_id; n_a, n_b tokens; n_groups; n_links; n_best, the links whose pair is in as many
    documents as any pair of the same first token; count_sum, over all links the number of documents with that
    pair; groups_sha256, the digest of what ``token_groups`` returns. Null and empty texts, and those whose bytes a
    tokenizer doesn't keep, have zeros and an empty digest. Repeated ids are documents of their own.
    """
    blocks = cut_lineage(aligned_blocks(docs, first, second), "aligned-blocks")
    held = blocks.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    held = held.select("block", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total"))
    most = totals.groupBy(F.shiftright("pair", 32).alias("token")).agg(F.max("total").alias("most"))
    totals = cut_lineage(totals.join(most, F.shiftright("pair", 32) == F.col("token")).select("pair", "total", (F.col("total") == F.col("most")).alias("best")),
                         "pair-totals")
    back = held.select(F.col("block").alias("of_block"), "pair").join(totals, "pair")

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        own = rows.filter(pc.is_valid(rows.column("pairs")))
        rows = rows.filter(pc.is_valid(rows.column("words")))
        pairs = pairs.sort_by("pair")
        sizes, links = (own.column(x).combine_chunks().flatten().to_numpy() for x in ("sizes", "links"))
        words = rows.column("words").combine_chunks()
        word, edges = words.flatten().to_numpy(), np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        sums = []
        for column in ("best", "total"):
            per_link = pairs.column(column).cast(pa.int64()).to_numpy()[links]
            per_word = np.diff(np.append(0, np.cumsum(per_link))[np.append(0, np.cumsum(sizes))])
            sums.append(np.diff(np.append(0, np.cumsum(per_word[word]))[edges]))
        kept = {x: rows.column(x) for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
        return pa.table(kept | {"n_best": sums[0], "count_sum": sums[1]}).select(OUT)

    return blocks.groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


OUT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
