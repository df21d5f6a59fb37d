"""Ready-made jobs over a folder of input tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import exact_dedup, line_dedup, lm_scoring, mixing, near_dedup, packing, page_text, personal_data, quality_rules, substring_dedup, token_alignment, tree_bpe
from cardwatch.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).drop("n_chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_documents(read_table(spark, folder, "documents"), tokenizer)


def mixed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which training reads the documents, small sources repeated up to twice."""
    return mixing.mixed_order(read_table(spark, folder, "documents"))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents")).drop("content")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted_pages(read_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def repeated_text_units(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sentences to remove because an earlier document has them."""
    return line_dedup.repeated_units(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, by shingles of four words."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a trigram model of all documents."""
    return lm_scoring.backoff_scores(read_table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that go because an earlier document has them."""
    return substring_dedup.repeated_passages(read_table(spark, folder, "documents")).drop("removed")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens of a byte-level and a sentencepiece vocabulary, aligned."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned_documents(
        read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    )


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return tree_bpe.encoding_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
