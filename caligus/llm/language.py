"""Language identification by averaged embeddings of hashed subwords.

A text's subwords are the runs of three and four bytes inside its words, word edges included;
each has an embedding in a hashed table. Their average goes through a linear softmax. Table and
softmax are fitted together by stochastic gradient descent on a bounded sample of labelled
documents; every text is then read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caligus.llm.words import chunks, text_bytes, widened

UNKNOWN = "und"
BUCKET_BITS = 14
SIZES = (3, 4)
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = _FOLDED[91:97] = _FOLDED[123:128] = 0  # all but letters separates words
#: A step of gradient descent is shortened to this length.
LONGEST_STEP = 1.0
_MULTIPLIER = np.uint32(2654435761)


def subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, the table rows of all subwords and where each text's begin."""
    data, ends = text_bytes(column)
    codes = np.zeros(len(data) + len(column) + 1, np.uint32)  # a separator before each text and at the end
    codes[np.arange(len(data)) + np.repeat(np.arange(1, len(column) + 1), np.diff(ends))] = _FOLDED[data]
    first = ends + np.arange(len(column) + 1)
    for size in SIZES:
        hashed = np.full(max(0, len(codes) - size + 1), size, np.uint32)
        whole = np.ones(len(hashed), bool)
        for i in range(size):
            part = codes[i: len(hashed) + i]
            hashed = (hashed ^ part) * _MULTIPLIER
            if 0 < i < size - 1:
                whole &= part > 0
        at = np.flatnonzero(whole)
        yield (hashed[at] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.searchsorted(at, first)


def has_letters(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, ends = text_bytes(column)
    ascii_letters = np.concatenate([[0], np.cumsum((_FOLDED[data] > 0) & (data < 128))])
    found = ascii_letters[ends[1:]] > ascii_letters[ends[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
    return found


@dataclass
class LanguageModel:
    """A fitted classifier: ``table`` holds each subword's share in each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, column: pa.Array) -> np.ndarray:
        total = np.zeros((len(column), len(self.languages)))
        count = np.zeros(len(column))
        for rows, first in subwords(column):
            size = np.diff(first)
            some = np.flatnonzero(size)
            if len(some):
                for k in range(len(self.languages)):
                    total[some, k] += np.add.reduceat(self.table[k][rows], first[:-1][some], dtype=np.float64)
            count += size
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        odds = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, labels: list[str], dimensions: int = 16, epochs: int = 12, rate: float = 0.5,
        seed: int = 7, kept_share: float = 0.995) -> LanguageModel:
    """Fit on four fifths of the texts; the rest sets the temperature and the rejection threshold.

    The temperature is the one under which the held-back labels are likeliest. Texts scored lower
    than all but ``1 - kept_share`` of the rightly labelled held-back ones, and below one half,
    are rejected.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0))
    truth = np.searchsorted(languages, labels)
    counts = np.zeros((len(labels), 1 << BUCKET_BITS), np.float32)
    for rows, first in subwords(texts):
        for i, (a, b) in enumerate(zip(first, first[1:])):
            counts[i] += np.bincount(rows[a:b], minlength=counts.shape[1])
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5:]
    embedding = random.normal(0, 0.3, (counts.shape[1], dimensions)).astype(np.float32)
    weights = random.normal(0, 0.3, (dimensions, len(languages)))
    bias = np.zeros(len(languages))
    balance = len(truth) / len(languages) / np.bincount(truth, minlength=len(languages))
    model = LanguageModel(languages, np.zeros(0), bias)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        random.shuffle(train)
        for at in range(0, len(train), 32):
            rows = train[at: at + 32]
            average = counts[rows] @ embedding
            error = model.probabilities(average @ weights + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error *= (balance[truth[rows]] / len(rows))[:, None]
            slopes = [average.T @ error, counts[rows].T @ (error @ weights.T).astype(np.float32), error.sum(axis=0)]
            for values, slope, scale in zip((weights, embedding, bias), slopes, (1, 200, 0.1)):
                slope *= step * scale
                values -= slope / max(1.0, float(np.linalg.norm(slope)) / LONGEST_STEP)
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ weights).T.astype(np.float32)), bias)
    if len(held):
        logits, own = counts[held] @ model.table.T + bias, truth[held]
        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(held)), own] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
        odds = model.probabilities(logits)
        right = np.sort(odds.max(axis=1)[odds.argmax(axis=1) == own])
        if len(right):
            model.threshold = float(min(0.5, right[int(len(right) * (1 - kept_share))]))
    return model


def texts_each(counts: list[int], documents: int) -> int:
    """How many texts of each language make ``documents`` together, if those with fewer give all."""
    left = documents
    for i, n in enumerate(sorted(counts)):
        if n * (len(counts) - i) >= left:
            return max(1, -(-left // (len(counts) - i)))
        left -= n
    return max(counts, default=1)


def training_sample(labelled: DataFrame, documents: int) -> tuple[pa.Array, list[str]]:
    """At most ``documents`` labelled texts, as many of each language as it has, chosen by a hash of doc_id.

    Each language has one text at least, also if there are more languages than ``documents``. Only texts
    whose hash is low enough for about twice as many are sorted, however many there are.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("doc_id").alias("h"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = texts_each(list(counts.values()), documents)
    highest = [(lang, (1 << 64) * min(n, 2 * each + 100) // n - (1 << 63) - 1) for lang, n in counts.items()]
    highest = F.broadcast(labelled.sparkSession.createDataFrame(highest, "lang string, highest long"))  # one row a language
    order = Window.partitionBy("lang").orderBy("h", "text")
    sample = rows.join(highest, "lang").where("h <= highest").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= each)
    sample = sample.orderBy("rank", "h", "lang", "text").limit(max(documents, len(counts))).select("text", "lang")
    sample = sample.toArrow().combine_chunks()
    return pa.array(sample.column("text").to_pylist(), pa.string()), sample.column("lang").to_pylist()


def identify_language(docs: DataFrame, labelled: DataFrame, sample_documents: int = 1500) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected; columns of those names are replaced.

    The classifier learns from ``labelled`` (doc_id, text, lang), of which at most
    ``sample_documents`` rows, or one a language, reach Spark's driver. A text that is null or has no letter gets
    ``und``, score 0 and is rejected. If nothing is labelled, all others get ``und`` and 0 as well,
    but aren't rejected.
    """
    model = fit(*training_sample(labelled, sample_documents))
    docs = docs.drop("lang_pred", "score", "rejected")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for part in chunks(batches, "text"):
            texts = part.column("text")
            known = has_letters(texts)
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if model.languages:
                odds = model.probabilities(model.logits(texts))
                best, score = np.where(known, odds.argmax(axis=1), -1), np.where(known, odds.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0)),
                 pa.array(~known | (score < model.threshold))],
                [*part.schema.names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(run, widened(docs, "lang_pred string, score double, rejected boolean"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
