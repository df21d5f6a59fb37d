"""Removing lines, sentences and runs of them that an earlier document already has.

Texts are cut into sentences at line breaks and sentence ends.  A sentence long
enough to say something about copying is a unit; a shorter one counts with its
neighbours, as the shortest run that is long enough.  So a repeated line or
passage goes as a whole, however short its sentences are.  Each unit is
normalised and hashed; over the whole corpus the occurrence with the smallest
document id, then the smallest offset, is kept and the others are marked with
their place in the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged

#: Characters of a unit: ten words have as many at least. Shorter ones repeat by chance or habit.
MIN_CHARS = 19

_SENTENCE = re.compile(r"[^\n.!?。！？｡．।؟۔]+[.!?。！？｡．।؟۔]*")

#: Vowel signs and other marks belong to their letters, although they are no letters themselves.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x1F000)) if unicodedata.category(c)[0] == "M")
_NOISE = re.compile(rf"(?:[^\w{_MARKS}]|_)+")
_PLAIN_NOISE = re.compile(r"[\W_]+")

#: Chinese, Japanese and Korean characters say as much as two letters.
_WIDE = re.compile("[\u1100-\u11ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


def _sentences(text: str, min_chars: int) -> Iterator[tuple[int, int, str, int]]:
    """Start, end, normal form and size of every sentence with a letter or digit, and of long rows of other characters."""
    for found in _SENTENCE.finditer(text):
        bare = found[0].strip()
        plain = bare.isascii()
        normal = (_PLAIN_NOISE if plain else _NOISE).sub(" ", bare.lower()).strip() or (bare if len(bare) >= min_chars else "")
        if normal:
            start = found.start() + found[0].index(bare[0])
            yield start, start + len(bare), normal, len(normal) + (0 if plain else len(_WIDE.findall(normal)))


def units_of(text: str, min_chars: int) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and digest of every shortest run of sentences of at least ``min_chars`` characters.

    Each sentence begins one run and ends one, so the runs within a repeated
    passage cover all of it.  Units are equal when they agree but for case,
    punctuation and white space.
    """
    sentences = list(_sentences(text, min_chars))
    begins, ends, at = [], [], 0
    for *_, size in sentences:
        begins.append(at)
        ends.append(at + size)
        at += size + 1
    runs = {}
    for k in range(len(sentences)):
        if ends[k] - begins[k] >= min_chars:
            runs[k, k] = None
            continue
        if (last := bisect_left(ends, begins[k] + min_chars)) < len(ends):
            runs[k, last] = None
        if (first := bisect_right(begins, ends[k] - min_chars) - 1) >= 0:
            runs[first, k] = None
    for first, last in runs:
        normal = sentences[first][2] if first == last else " ".join(s[2] for s in sentences[first : last + 1])
        start = sentences[first][0]
        yield start, sentences[last][1] - start, hashlib.blake2b(normal.encode("utf-8", "replace"), digest_size=16).digest()


def repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Units of ``docs`` (doc_id, text, any other columns) that occur earlier.

    Returns one row per unit to remove: doc_id, start and length in code points,
    and the kept occurrence as kept_doc_id and kept_start.  Units of short
    sentences can overlap (see :func:`without_units`), but none overlaps the
    occurrence that is kept for it.  Null texts have no units; null ids rank
    last; of rows repeated with their id, all occurrences equal to the kept
    place stay.  An empty table gives no rows.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *unit) for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]) if text for unit in units_of(text, min_chars)]
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "digest"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    units = staged(docs.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, start int, length int, digest binary"), "text-units")
    place = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("start"), F.col("length"))
    # Stored first, so that the join can split the rows of a very common unit over several tasks.
    kept = staged(units.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("kept")).filter("n > 1"), "kept-units")
    overlaps = F.coalesce(F.col("doc_id") == F.col("kept.doc_id"), F.lit(False)) & (F.col("start") < F.col("kept.start") + F.col("kept.length"))
    return (
        units.join(kept, "digest")
        .filter((place != F.col("kept")) & ~overlaps)
        .select("doc_id", F.col("start").cast("long"), F.col("length").cast("long"), F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").cast("long").alias("kept_start"))
    )


def without_units(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given (start, length) spans."""
    out, at = [], 0
    for start, length in sorted(spans):
        out.append(text[at:start])
        at = max(at, start + length)
    return "".join([*out, text[at:]])
