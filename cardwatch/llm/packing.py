"""Packing token sequences: dominance reduction, then best fit.

Packing depends on lengths alone, and a length is at most the sequence size.
So the plan is made from a count per length, a table that never grows with the
corpus: first the sets that provably dominate every alternative are fixed
(Martello and Toth's reduction), then the rest is packed best fit, longest
first.  The plan says how many sequences have which lengths; pieces take their
places in it by their rank among the pieces of the same length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged

END_OF_TEXT = 0

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters outside Latin script, or white space on which regular-expression engines differ.
_UNUSUAL = re.compile("[^\\x00-\\x1b\\x20-\\x84\\x86-ɏ‐-‧‰-⁞₠-₿]")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class ByteEncoder:
    """Token ids of a byte-level BPE vocabulary given as the text of its ``tokenizers`` file.

    Latin text goes through ``tiktoken``, several times faster and with the same
    ids, when the vocabulary ranks its merges by id; anything else through
    ``tokenizers`` itself.  Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._exact = Tokenizer.from_str(definition)
        self._exact.encode_special_tokens = True
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=())


def _piece_maker(definition, size: int, keep_ids: bool):
    """Tokenise documents and cut those longer than ``size``."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(definition.value)
        chunk = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                start, length = 0, len(ids) % size or size
                piece = 0
                while start < len(ids):
                    part = ids[start : start + length]
                    row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), chunk, seen[length])
                    out.append((*row, part.astype(np.int32)) if keep_ids else row)
                    seen[length] += 1
                    start, length, piece = start + length, size, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "nth", *(["ids"] if keep_ids else [])]
            frame = pd.DataFrame(out, columns=names)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return make


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int, keep_ids: bool) -> DataFrame:
    """Cut every document's ids into pieces of at most ``size``; the first takes the remainder.

    ``chunk`` and ``nth`` number the pieces of one length: the nth of that task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, chunk int, nth bigint"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _piece_maker(definition, size, keep_ids), schema + (", ids array<int>" if keep_ids else "")
    )


@dataclass
class Bins:
    """``count`` sequences that all hold pieces of ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def dominant_sets(left: np.ndarray, size: int) -> list[Bins]:
    """Fix and take out of ``left`` (pieces per length) the sets that dominate all alternatives.

    For a piece, longest first, with ``free`` room beside it:

    - nothing fits: it stays alone;
    - another piece fills the room exactly: no other company can be better;
    - only one more piece fits, whichever it is: the longest is the best.
    """
    fixed = []
    smallest = 1
    for a in range(size, 0, -1):
        while left[a]:
            free = size - a
            while smallest <= size and not left[smallest]:
                smallest += 1
            partner = free
            while partner and not left[partner] - (partner == a and left[a] == 1):
                partner -= 1
            second = smallest if left[smallest] > 1 else next((s for s in range(smallest + 1, free + 1) if left[s]), size)
            if free and partner != free and smallest + second <= free:
                break
            if not partner:
                fixed.append(Bins((a,), int(left[a])))
                left[a] = 0
            elif partner == a:
                fixed.append(Bins((a, a), int(left[a]) // 2))
                left[a] %= 2
            else:
                times = int(min(left[a], left[partner]))
                fixed.append(Bins((a, partner), times))
                left[a] -= times
                left[partner] -= times
    return fixed


def best_fit(left: np.ndarray, size: int) -> list[Bins]:
    """Pack the pieces counted in ``left``, longest first, each where the least room remains."""
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            room = next((r for r in range(length, size) if by_room.get(r)), None)
            if room is None:
                each = min(size // length, n)
                by_room[size - each * length].append(Bins((length,) * each, n // each))
                n %= each
                continue
            bins = by_room[room].pop()
            each = min(room // length, n)
            times = min(bins.count, n // each)
            if bins.count > times:
                by_room[room].append(Bins(bins.lengths, bins.count - times))
            by_room[room - each * length].append(Bins((*bins.lengths, *(length,) * each), times))
            n -= each * times
    return [b for group in by_room.values() for b in group]


def packing_plan(pieces_by_length: dict[int, int], size: int) -> list[Bins]:
    """Sequences for the given number of pieces of each length."""
    left = np.zeros(size + 2, np.int64)
    for length, n in pieces_by_length.items():
        left[length] = n
    return [*dominant_sets(left, size), *best_fit(left, size)]


def _places(plan: list[Bins]) -> dict[int, np.ndarray]:
    """Per length: rows of (first rank, first sequence, offset), by rank."""
    taken: dict[int, int] = defaultdict(int)
    places = defaultdict(list)
    sequence = 0
    for bins in plan:
        offset = 0
        for length in bins.lengths:
            places[length].append((taken[length], sequence, offset))
            taken[length] += bins.count
            offset += length
        sequence += bins.count
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _placer(places):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                table = places.value[length]
                at = table[np.searchsorted(table[:, 0], ranks[own], side="right") - 1]
                sequence[own], offset[own] = at[:, 1] + ranks[own] - at[:, 0], at[:, 2]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    return place


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack the documents (doc_id, text, any other columns) into sequences of at most ``size`` tokens.

    A document is its token ids and one end-of-text id; a null text is empty.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset; with ``keep_ids`` also the ids.  Only documents
    longer than ``size`` are cut.  Repeated rows are packed as often as they
    occur, null ids like any other, and an empty table gives no rows.
    """
    pieces = staged(tokenised_pieces(docs, tokenizer_file, size, keep_ids), "token-pieces")
    counts = staged(pieces.groupBy("length", "chunk").agg(F.count("*").alias("n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(packing_plan(totals, size)))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "chunk"]).withColumn("rank", F.col("first") + F.col("nth"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    ranked = ranked.select(*kept, "rank")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInPandas(_placer(places), f"{schema}, sequence_id bigint, offset bigint")
