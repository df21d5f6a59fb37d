"""Byte-level BPE as a tree reduction over pieces of text.

Encodings of neighbouring texts can be joined: only tokens near the seam can
change.  So a text is encoded in halves, halves of halves and so on, on as many
machines as there are pieces, and neighbours are joined by encoding a window
around the seam anew.  The window grows until the tokens outside are proven:

- Words.  The split pattern never looks back and at most three characters
  ahead of a word's start, or one past its end.  Words that far from the seam
  stay, and from the first word start that window and right text share, all
  later words are the same.
- Tokens of a long word.  Tokens are the word's encoding if and only if each
  two neighbours are the encoding of their joint bytes: the first merge across
  a border would show in that pair too.  A window whose both borders pass is done.

Decoding is a plain concatenation, whatever the tree.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.packing import SPLIT_PATTERN
from cardwatch.llm.staging import staged

#: Texts longer than this many characters are encoded in pieces, each a task's row.
BLOCK = 1 << 16

#: Longer runs of bytes without a split are encoded in halves.
_HALVED = 512

#: Runs of more bytes than this are merged with a queue of pairs.
_QUEUED = 96

#: White space as Unicode defines it; regular-expression engines differ on control characters.
_WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words whose ids a worker process remembers, about 50 MB of them.
_REMEMBERED = 1 << 18

#: Rows that are encoded or decoded before they are handed on.
_ROWS_AT_ONCE = 1000


@dataclass
class Segment:
    """An encoded text: where its words end, and how many of ``ids`` there are up to each end."""

    text: str
    ends: np.ndarray
    upto: np.ndarray
    ids: np.ndarray

    def part(self, first: int, last: int) -> Segment:
        """Words ``first`` to ``last``, the latter excluded."""
        at, ids = (int(self.ends[first - 1]), int(self.upto[first - 1])) if first else (0, 0)
        stop, ids_stop = (int(self.ends[last - 1]), int(self.upto[last - 1])) if last else (0, 0)
        return Segment(self.text[at:stop], self.ends[first:last] - at, self.upto[first:last] - ids, self.ids[ids:ids_stop])

    def settled(self) -> int:
        """How many words stay as they are whatever text follows."""
        starts = np.append(0, self.ends[:-1])
        return min(int(np.searchsorted(starts, len(self.text) - 3, side="right")), max(len(self.ends) - 1, 0))


def _concatenated(parts: list[Segment]) -> Segment:
    at = np.cumsum([0, *(len(p.text) for p in parts)])
    ids = np.cumsum([0, *(len(p.ids) for p in parts)])
    return Segment(
        "".join(p.text for p in parts),
        np.concatenate([p.ends + a for p, a in zip(parts, at)]),
        np.concatenate([p.upto + i for p, i in zip(parts, ids)]),
        np.concatenate([p.ids for p in parts]),
    )


class _Remembered(dict):
    """Ids by word, encoded when first met, as the bytes of 32-bit numbers: small, and put together in one step."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = ids = array("i", self._encode(word.encode("utf-8", "replace"))).tobytes()
        return ids


class TreeEncoder:
    """Encodes and decodes with a table of token bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self._ranks = ranks
        self._bytes = {i: token for token, i in ranks.items()}
        self._words = regex.compile(pattern.replace(r"[^\s", f"[^{_WHITE}").replace(r"\s", f"[{_WHITE}]").replace(r"\S", f"[^{_WHITE}]")).findall
        self._word = _Remembered(self.word_ids).__getitem__
        self._neighbours = lru_cache(1 << 16)(lambda a, b: self._merged(self._bytes[a] + self._bytes[b]) == [a, b])

    def _merged(self, data: bytes) -> list[int]:
        """Join neighbours of the lowest rank, the leftmost first, until none has a rank."""
        rank, none = self._ranks.get, len(self._ranks) + 256
        if len(data) > _QUEUED:
            return self._merged_by_queue(data)
        tokens = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            tokens[i] += tokens.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(tokens[i - 1] + tokens[i], none)
            if i < len(pairs):
                pairs[i] = rank(tokens[i] + tokens[i + 1], none)
        return [self._ranks[t] for t in tokens]

    def _merged_by_queue(self, data: bytes) -> list[int]:
        """The same for long runs, whose pairs wait in a queue."""
        ranks = self._ranks
        n = len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n))  # of the token that starts at each byte
        waiting = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, end = heapq.heappop(waiting)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been joined with another token
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(data[i : ends[end]])) is not None:
                    heapq.heappush(waiting, (r, i, ends[end]))
            if i and (r := ranks.get(data[before[i] : end])) is not None:
                heapq.heappush(waiting, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : ends[i]]])
            i = ends[i]
        return ids

    def _joined_ids(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbouring parts of one word, given the ids of each."""
        width = 2
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            window = self._merged(self.decode(left[a:] + right[:b]))
            if (not a or self._neighbours(left[a - 1], window[0])) and (b == len(right) or self._neighbours(window[-1], right[b])):
                return left[:a] + window + right[b:]
            width *= 2

    def word_ids(self, data: bytes) -> list[int]:
        """The ids of a word's bytes."""
        if data in self._ranks:
            return [self._ranks[data]]
        if len(data) <= _HALVED:
            return self._merged(data)
        middle = len(data) // 2
        return self._joined_ids(self.word_ids(data[:middle]), self.word_ids(data[middle:]))

    def segment(self, text: str) -> Segment:
        """Encode a text word by word."""
        words = self._words(text)
        ids = list(map(self._word, words))
        return Segment(
            text, np.cumsum(list(map(len, words)), dtype=np.int64), np.cumsum(list(map(len, ids)), dtype=np.int64) // 4,
            np.frombuffer(b"".join(ids), np.int32),
        )

    def joined(self, left: Segment, right: Segment) -> Segment:
        """The encoding of two neighbouring texts, given the encoding of each."""
        if not left.text or not right.text:
            return left if left.text else right
        kept = left.settled()
        tail = left.part(kept, len(left.ends))
        width = 4
        while True:
            head = right.part(0, min(width, len(right.ends)))
            window = self.segment(tail.text + head.text)
            if len(head.ends) == len(right.ends):
                return _concatenated([left.part(0, kept), window])
            starts = np.append(0, head.ends) + len(tail.text)
            shared = np.intersect1d(window.ends[: window.settled()], starts)
            if shared.size:
                last = int(np.searchsorted(window.ends, shared[-1])) + 1
                rest = int(np.searchsorted(starts, shared[-1]))
                return _concatenated([left.part(0, kept), window.part(0, last), right.part(rest, len(right.ends))])
            width *= 2

    def reduced(self, parts: list[Segment]) -> Segment:
        """Join neighbours, then joined neighbours, up to one segment."""
        while len(parts) > 1:
            pairs = [self.joined(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def encode(self, text: str, block: int = BLOCK) -> np.ndarray:
        """The ids of a text."""
        if len(text) <= block:
            return np.frombuffer(b"".join(map(self._word, self._words(text))), np.int32)
        return self.reduced([self.segment(text[at : at + block]) for at in range(0, len(text), block)]).ids

    def decode(self, ids) -> bytes:
        """The bytes of some ids."""
        return b"".join(map(self._bytes.__getitem__, ids))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the text of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=1)
def _encoder(lines: bytes) -> TreeEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return TreeEncoder(read_ranks(lines))


def _table(docs: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch[at : at + _ROWS_AT_ONCE] for batch in batches for at in range(0, len(batch), _ROWS_AT_ONCE))


def _short_encoder(table):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(table.value)
        for batch in _parts(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": [encoder.encode(t or "") for t in batch["text"]]})

    return encode


def _cutter(block: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                for at in range(0, len(text), block):
                    yield pd.DataFrame({"row": [row], "doc_id": pd.array([doc_id], "Int64"), "at": [at], "text": [text[at : at + block]]})

    return cut


def _segment_encoder(table):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(table.value)
        for batch in batches:
            parts = [encoder.segment(t) for t in batch["text"]]
            yield batch.assign(ends=[p.ends for p in parts], upto=[p.upto for p in parts], ids=[p.ids for p in parts])

    return encode


def _joiner(table):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        whole = _encoder(table.value).reduced([Segment(*p) for p in zip(rows["text"], rows["ends"], rows["upto"], rows["ids"])])
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64")[:1], "ids": [whole.ids]})

    return join


def encoded_documents(docs: DataFrame, rank_file: str, block: int = BLOCK) -> DataFrame:
    """Token ids of the documents (doc_id, text, any other columns): doc_id and ids, one row each.

    The ids are those of the vocabulary in ``rank_file`` without special tokens.
    Texts of more than ``block`` characters are cut anywhere, spread over the
    cluster, and their pieces joined.  A null or empty text has no ids; repeated
    rows and null doc_ids stay as they are, and an empty table gives no rows.
    """
    table = _table(docs, rank_file)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > block, F.lit(False))
    short = docs.filter(~is_long).mapInPandas(_short_encoder(table), "doc_id bigint, ids array<int>")
    pieces = (
        docs.filter(is_long).withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(_cutter(block), "row bigint, doc_id bigint, at bigint, text string")
    )
    # Written first: row numbers must not change when a lost task runs again.
    encoded = staged(pieces, "text-pieces").repartition("row", "at").mapInPandas(
        _segment_encoder(table), "row bigint, doc_id bigint, at bigint, text string, ends array<bigint>, upto array<bigint>, ids array<int>"
    )
    return short.unionByName(encoded.groupBy("row").applyInPandas(_joiner(table), "doc_id bigint, ids array<int>"))


def with_decoded(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, to a table of doc_id and ids."""
    table = _table(encoded, rank_file)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(table.value)
        for batch in _parts(batches):
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), decoded=[encoder.decode(i.tolist()) for i in batch["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id bigint, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are lowercase hex, of the decimal ids joined by spaces and of
    the decoded bytes, which are the text's own.
    """
    return with_decoded(encoded_documents(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
