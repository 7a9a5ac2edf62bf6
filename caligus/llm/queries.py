"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and the folder and returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caligus.llm import (alignment, bpe, decontamination, language, packing, pages, ranking, repeats, simhash,
                         syncmers)
from caligus.sources.tables import read_table


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file, by default the word-level byte-pair one; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and digests of the ids and of the text they decode to."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose id isn't held out."""
    docs = read_table(spark, data_dir, "documents")
    labelled = docs.where(~language.held_out(F.col("doc_id")))
    return language.identify_language(docs.select("doc_id", "text"), labelled).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, distance=3)


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=200).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(read_table(spark, data_dir, "pages"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return syncmers.edit_and_compare(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096, with a checksum of each piece."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary(), end_token=2, capacity=4096)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary split every document, and how common the token pairs are."""
    return alignment.compare_tokenizers(read_table(spark, data_dir, "documents"), vocabulary(name="byte_bpe_50k.json"),
                                        vocabulary(name="piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranking.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
