"""Scoring documents with a stupid-backoff language model of the corpus itself.

The model is a set of n-gram count tables, partitioned by hash.  Documents are
gathered in chunks; a chunk lists its distinct n-grams once, sends each table
partition its share, and gets back their counts in the whole corpus.  The
counts are joined to the n-grams of the documents and summed per document.

An n-gram counted once occurs only where it is being scored.  It says nothing
about the text, so the score backs off to the shorter n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import mixed, word_hashes
from cardwatch.llm.staging import staged

#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4

#: Words that a chunk of documents and a partition of the count tables hold, about.
CHUNK_WORDS = 500_000
TABLE_GRAMS = 2_000_000


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte plane by byte plane: the many zero bytes lie together."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as word numbers into the chunk's vocabulary, most frequent word first."""
    ids, words, size, nth = [], [], 0, 0

    def chunk() -> pd.DataFrame:
        vocabulary, index, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        rank = np.argsort(-counts, kind="stable")
        place = np.empty_like(rank)
        place[rank] = np.arange(len(rank))
        return pd.DataFrame({
            "chunk": [(TaskContext.get().partitionId() << 32) + nth], "ids": [pd.array(ids, "Int64").to_numpy(object, na_value=None)],
            "lengths": [np.array([len(w) for w in words])], "words": [_packed(place[index])], "vocabulary": [vocabulary[rank].tobytes()],
        })

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            ids.append(doc_id)
            words.append(word_hashes(text))
            size += len(words[-1])
            if size >= CHUNK_WORDS or len(ids) >= CHUNK_WORDS // 10:
                yield chunk()
                ids, words, size, nth = [], [], 0, nth + 1
    if ids:
        yield chunk()


def _grams(words: np.ndarray, vocabulary: np.ndarray, lengths: np.ndarray, order: int):
    """Per n up to ``order``: sorted hashes of the distinct n-grams, and for each word the place of the n-gram it ends (-1: none)."""
    in_document = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = vocabulary
    places = words.astype(np.int64)
    for n in range(1, order + 1):
        if n > 1:
            whole = np.flatnonzero(in_document >= n - 1)
            pairs, inverse = np.unique((places[whole - 1] << 32) | words[whole].astype(np.int64), return_inverse=True)
            hashes = mixed(mixed(hashes[pairs >> 32]) + vocabulary[pairs & 0xFFFFFFFF] + np.uint64(n))
            places = np.full(len(words), -1)
            places[whole] = inverse
        ranked = np.argsort(hashes)
        new = np.empty_like(ranked)
        new[ranked] = np.arange(len(ranked))
        hashes, places = hashes[ranked], np.where(places >= 0, new[places], -1) if len(new) else places
        yield n, hashes, places


def _requests(length: int, bits: int):
    """Send each table partition the n-grams of ``length`` words in a chunk that it counts."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, vocabulary = _unpacked(row.words), np.frombuffer(row.vocabulary, np.uint64)
                *_, (n, hashes, places) = _grams(words, vocabulary, row.lengths, length)
                counts = np.bincount(places[places >= 0], minlength=len(hashes))
                part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                cuts = np.searchsorted(part, np.arange((1 << bits) + 1))
                steps = np.diff(hashes, prepend=np.uint64(0))
                steps[cuts[:-1][cuts[:-1] < len(hashes)]] = hashes[cuts[:-1][cuts[:-1] < len(hashes)]]
                rows = [(p, row.chunk, n, _packed(steps[a:b]), _packed(counts[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pd.DataFrame(rows, columns=["part", "chunk", "n", "grams", "counts"])

    return ask


def _counted(table: pd.DataFrame) -> pd.DataFrame:
    """Sum one partition of the n-gram counts and answer every chunk in its own order."""
    grams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in table["grams"]]
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([_unpacked(c) for c in table["counts"]]), minlength=len(distinct))
    answers = np.split(totals[place], np.cumsum([len(g) for g in grams])[:-1])
    return pd.DataFrame({"chunk": table["chunk"], "n": table["n"], "part": table["part"], "totals": [_packed(a) for a in answers]})


def _scored(order: int, corpus_words: int):
    """Join the counts to the n-grams of a chunk's documents and sum per document."""

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        lengths = np.asarray(row["lengths"])
        words, vocabulary = _unpacked(row["words"]), np.frombuffer(row["vocabulary"], np.uint64)
        logs = np.zeros(len(words))
        context = np.full(len(words), corpus_words, float)
        for n, _, places in _grams(words, vocabulary, lengths, order):
            own = answers[answers["n"] == n].sort_values("part")["totals"]
            totals = np.concatenate([np.zeros(0), *map(_unpacked, own)])
            counts = np.where(places >= 0, totals[places], 0) if len(totals) else np.zeros(len(words))
            known = counts > (1 if n > 1 else 0)
            longest = np.log2(np.maximum(counts, 1)) - np.log2(context)
            logs = np.where(known, longest, logs + np.log2(BACKOFF)) if n > 1 else longest
            # Beyond the first words of a document there is no longer n-gram to back off from.
            if n > 1:
                logs = np.where(places >= 0, logs, before)
            before = logs
            context = np.concatenate([[1.0], counts[:-1]]).clip(1)
        document = np.repeat(np.arange(len(lengths)), lengths)
        return pd.DataFrame({
            "doc_id": pd.array(list(row["ids"]), "Int64"), "n_words": lengths, "log2_score": np.bincount(document, weights=logs, minlength=len(lengths)),
        })

    return score


def backoff_scores(docs: DataFrame, order: int = 3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, any other columns) with n-grams up to ``order``.

    Words are separated by white space; case of A to Z is ignored.  Returns
    doc_id, n_words, log2_score (the sum over all words) and mean_log2 (null
    without words).  Null and blank texts score 0; repeated rows count and are
    scored as often as they occur; an empty table gives no rows.
    """
    chunks = staged(
        docs.select("doc_id", "text").mapInPandas(
            _chunked, "chunk bigint, ids array<bigint>, lengths array<bigint>, words binary, vocabulary binary"
        ),
        "word-chunks",
    )
    corpus_words = chunks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    bits = max(1, (corpus_words // TABLE_GRAMS).bit_length())

    def counted(length: int) -> DataFrame:
        asked = chunks.mapInPandas(_requests(length, bits), "part bigint, chunk bigint, n int, grams binary, counts binary")
        return staged(asked.groupBy("part").applyInPandas(_counted, "chunk bigint, n int, part bigint, totals binary"), "gram-counts")

    # One length after the other: what chunks send for it is gone from the disks before the next.
    answers = reduce(DataFrame.unionByName, [counted(n) for n in range(1, order + 1)])
    scores = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _scored(order, corpus_words), "doc_id bigint, n_words bigint, log2_score double"
    )
    return scores.withColumn("mean_log2", F.col("log2_score") / F.nullif("n_words", F.lit(0)))
