"""Alignment of the tokens of two tokenizers over the same texts.

A byte-level BPE (A) and a sentencepiece model (B) cut a text in different
places.  Where both cut, their tokens form a closed group; the two tokens that
end there are linked.  How often two ids are linked in the whole corpus tells
which of them stand for each other.

Cuts come from the tokenizers' own spans: character offsets of A, spans of B's
encoding.  Spans only tell characters apart, so the tokens that share a
character (one letter in several bytes, byte-fallback tokens) are placed by
their decoded bytes.

Where no token of either vocabulary holds a word's end and the next space, texts
are aligned word by word, and a word that comes again costs a lookup.

Counting is relational.  Documents are gathered in chunks; each chunk counts its
pairs once, the corpus sums these counts per pair, and every chunk gets the sums
of its own pairs back for its documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.packing import byte_alphabet
from cardwatch.llm.staging import staged

#: Links that a chunk of documents gathers before its pairs are counted; a longer document is a chunk of its own.
_CHUNK_LINKS = 1 << 20

#: Words whose alignment a worker process remembers.
_REMEMBERED = 1 << 19

#: Before a space that follows another character; a last lone space stays with its word, as B has no tokens for it alone.
_WORD_STARTS = re.compile(r"(?<=\S)(?= .)", re.S)

_INNER_SPACE = re.compile(r"\S ")

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass(eq=False, slots=True)
class Alignment:
    """Groups of one word or text: ids of A and B, and the linked pair that ends each group, A's id in the upper half."""

    n_a: int
    n_b: int
    groups: str
    pairs: np.ndarray


def refined_ends(spans: np.ndarray, at: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Byte offset at which each token ends.

    ``spans`` are the tokens' spans in characters, ``at`` the byte offset of
    every character, ``lengths`` the tokens' bytes.  A token whose neighbours
    share none of its characters ends where its span ends; others are placed by
    their bytes, counted from the last such end.
    """
    starts, stops = spans[:, 0], spans[:, 1]
    coarse = np.append(stops[:-1] <= starts[1:], True) & (stops > starts)
    ends = at[stops]
    for i in np.flatnonzero(~coarse).tolist():
        ends[i] = (ends[i - 1] if i else 0) + lengths[i]
    return ends


class Aligner:
    """Aligns texts tokenised by the ``tokenizers`` definition A and the sentencepiece model B."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        size = self._a.get_vocab_size(with_added_tokens=True)
        self._a_bytes = [bytes(alphabet.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(size)]
        self._b_bytes = [self._piece_bytes(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._by_word = not any(_INNER_SPACE.search(t.decode("utf-8", "replace")) for t in [*self._a_bytes, *self._b_bytes])
        self._known: dict[str, Alignment | None] = {}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _learn(self, words: list[str]) -> None:
        """Align words that begin with a space, all at once; None for those whose bytes a tokenizer does not keep."""
        text = "".join(words)
        data = text.encode("utf-8", "replace")
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="offset_mapping")
        a_ids, b_ids = a.ids, b["ids"]
        a_tokens, b_tokens = [self._a_bytes[i] for i in a_ids], [self._b_bytes[i] for i in b_ids]
        if b"".join(a_tokens) != data or b"".join(b_tokens) != data:
            if len(words) == 1:
                self._known[text] = None
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        at = np.append(0, np.cumsum(1 + (codes >= 1 << 7) + (codes >= 1 << 11) + (codes >= 1 << 16)))
        b_spans = np.fromiter(chain.from_iterable(b["offsets"]), np.int64).reshape(-1, 2) + 1
        b_spans[0, 0] = 0  # B adds the first space itself
        a_spans = np.fromiter(chain.from_iterable(a.offsets), np.int64).reshape(-1, 2)
        a_ends = refined_ends(a_spans, at, list(map(len, a_tokens)))
        b_ends = refined_ends(b_spans, at, list(map(len, b_tokens)))
        cuts, a_last, b_last = np.intersect1d(a_ends, b_ends, return_indices=True)
        pairs = np.array(a_ids, np.int64)[a_last] << 32 | np.array(b_ids, np.int64)[b_last]
        a_text, b_text = list(map(str, a_ids)), list(map(str, b_ids))
        a_stops, b_stops = [0, *(a_last + 1).tolist()], [0, *(b_last + 1).tolist()]
        groups = [
            f"{','.join(a_text[i:x])}|{','.join(b_text[j:y])}"
            for i, x, j, y in zip(a_stops, a_stops[1:], b_stops, b_stops[1:])
        ]
        first = 0
        for word, last in zip(words, (np.searchsorted(cuts, at[np.cumsum(list(map(len, words)))]) + 1).tolist()):
            self._known[word] = Alignment(
                a_stops[last] - a_stops[first], b_stops[last] - b_stops[first], ";".join(groups[first:last]), pairs[first:last]
            )
            first = last

    def _words(self, text: str) -> list[str]:
        return _WORD_STARTS.split(" " + text) if self._by_word else [" " + text]

    def align(self, texts: list[str | None]) -> Iterator[list[Alignment]]:
        """The alignment of each text with a space before it, word by word; empty if there is none."""
        known = self._known
        for text in texts:
            words = self._words(text) if text else []
            new = list({w: None for w in words if w not in known})
            if new:
                if len(known) > _REMEMBERED:
                    known.clear()
                    new = list(dict.fromkeys(words))
                # A space at the end would run into the next word's.
                for part in ([w for w in new if w[-1] != " "], *([w] for w in new if w[-1] == " ")):
                    if part:
                        self._learn(part)
            found = [known[w] for w in words]
            yield [] if None in found else found


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per worker process, so that later tasks find the words of earlier ones."""
    return Aligner(definition, model)


_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, chunk string, links array<int>, pairs array<bigint>, times array<bigint>"


def _chunked_alignments(files):
    """Rows of two kinds: one per document, and one per chunk with its distinct pairs and their counts.

    A document's ``links`` are places in its chunk's ``pairs``.
    """

    def rows(docs: list[tuple], chunk: str) -> pd.DataFrame:
        pairs, places, times = np.unique(np.concatenate([d[-1] for d in docs]), return_inverse=True, return_counts=True)
        stops = np.cumsum([len(d[-1]) for d in docs])
        out = [(*d[:-1], chunk, links.astype(np.int32), None, None) for d, links in zip(docs, np.split(places, stops[:-1]))]
        frame = pd.DataFrame([*out, (None, None, None, None, chunk, None, pairs, times)], columns=[c.split()[0] for c in _ALIGNED.split(", ")])
        return frame.astype({"doc_id": "Int64", "n_a": "Int64", "n_b": "Int64"})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, task = _aligner(*files.value), TaskContext.get().partitionId()
        docs, links, chunk = [], 0, 0
        for batch in batches:
            for doc_id, words in zip(batch["doc_id"], aligner.align(batch["text"])):
                groups = hashlib.sha256(";".join([w.groups for w in words]).encode()).hexdigest() if words else ""
                pairs = np.concatenate([np.zeros(0, np.int64), *(w.pairs for w in words)])
                docs.append((doc_id, sum(w.n_a for w in words), sum(w.n_b for w in words), groups, pairs))
                links += len(pairs)
                if links >= _CHUNK_LINKS:
                    yield rows(docs, f"{task}-{chunk}")
                    docs, links, chunk = [], 0, chunk + 1
        if docs:
            yield rows(docs, f"{task}-{chunk}")

    return align


def _aligned(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_chunked_alignments(files), _ALIGNED)
    return staged(rows, "token-alignments")


def _chunk_pairs(aligned: DataFrame) -> DataFrame:
    return aligned.filter("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "own")
    ).select("chunk", "place", F.col("own.pairs").alias("pair"), F.col("own.times").alias("times"))


def _pair_counts(chunk_pairs: DataFrame) -> DataFrame:
    counts = chunk_pairs.groupBy("pair").agg(F.sum("times").alias("links")).withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int"))
    top = F.max("links").over(Window.partitionBy("b_id"))
    return counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a_id"), "b_id", "links", (F.col("links") == top).alias("is_best"))


def linked_ids(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How often ids of the two vocabularies end together in the corpus: a_id, b_id, links and is_best.

    ``is_best`` marks the ids of A that a B id is linked with most often.
    """
    return _pair_counts(_chunk_pairs(_aligned(docs, tokenizer_file, model_file))).drop("pair")


def _scored(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Sum the corpus counts of each document's links; both tables hold one chunk."""
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    counts[pairs["place"]], best[pairs["place"]] = pairs["links"], pairs["is_best"]
    out = docs[["doc_id", "n_a", "n_b", "groups_sha256"]].astype({"doc_id": "Int64"})
    sizes = [len(links) for links in docs["links"]]
    return out.assign(
        n_links=sizes, n_best=[int(best[links].sum()) for links in docs["links"]], count_sum=[int(counts[links].sum()) for links in docs["links"]]
    )


def aligned_documents(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the two tokenizations of every document (doc_id, text, any other columns).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent of its B id, ties included), count_sum (over all
    links, how often the corpus holds their pair) and groups_sha256.  Texts that
    are null, empty or changed by a tokenizer have no tokens: zeros and an empty
    digest.  Repeated rows count as often as they occur, null doc_ids stay, and an
    empty table gives no rows.
    """
    aligned = _aligned(docs, tokenizer_file, model_file)
    pairs = _chunk_pairs(aligned)
    scores = pairs.select("chunk", "place", "pair").join(_pair_counts(pairs), "pair").select("chunk", "place", "links", "is_best")
    own = aligned.filter("pairs is null").select("doc_id", "n_a", "n_b", "groups_sha256", "links", F.col("chunk").alias("gathered_in"))
    schema = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint"
    scored = own.groupBy("gathered_in").cogroup(scores.groupBy("chunk")).applyInPandas(_scored, schema)
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
