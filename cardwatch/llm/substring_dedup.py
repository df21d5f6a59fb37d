"""Removing passages that an earlier document has, from suffix order.

A byte goes when it lies in a string of 50 bytes that also starts in a document
with a smaller id.  To find those strings, suffixes must be brought together
that start alike, wherever their documents are stored:

1. Every string of 50 bytes is named by the smallest hash of the 20-byte grams
   in it.  Neighbouring strings mostly share their name, and equal strings
   always do.  Names met in one document only are put aside.
2. The stretches of text behind each remaining name go to one shard.  Of equal
   stretches in a group of documents only the earliest goes there: the others
   have an earlier copy, so all of their bytes go at once.
3. A shard orders the suffixes of its stretches by induced sorting on disk;
   suffixes that share 50 bytes stand together there, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import mixed
from cardwatch.llm.staging import staged
from cardwatch.llm.suffix_order import suffix_order

#: Bytes of a string that counts as repeated, and of the grams that name it.
LENGTH, GRAM = 50, 20

#: Text that a shard holds on average.
SHARD_BYTES = 2_000_000

#: Text that a task handles before it deals out what it found.
GATHERED_BYTES = 4_000_000

_BASE = 0xD1342543DE82EF95
_SLICE = 1 << 15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LAST = np.iinfo(np.int64).max


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SLICE + LENGTH, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _slice_names(data: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _POWERS[: len(data)], dtype=np.uint64)])
    least = mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[: len(data) - GRAM + 1])
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def named_stretches(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one name in documents that are read as one text.

    Returns the joined text; and per run its name, the number of its document,
    and the first and the end of its strings' starts in the joined text.
    """
    lengths = np.array([len(t) for t in texts])
    offsets = np.cumsum(lengths) - lengths
    limits = offsets + np.maximum(lengths - LENGTH + 1, 0)
    data = np.concatenate(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    n, last = len(data) - LENGTH + 1, np.uint64(0)
    names, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at in range(0, n, _SLICE):
        own = _slice_names(data[at : min(at + _SLICE, n) + LENGTH - 1])
        new = np.flatnonzero((own != np.append(last, own[:-1])) | begins[at : at + len(own)])
        names.append(own[new])
        starts.append(new + at)
        last = own[-1]
    names, starts = np.concatenate(names), np.concatenate(starts)
    document = np.searchsorted(offsets, starts, side="right") - 1
    # Strings that reach into the next document are none.
    ends = np.minimum(np.append(starts[1:], max(n, 0))[: len(starts)], limits[document])
    whole = starts < ends
    # Smallest hashes crowd near zero; mixed again they spread evenly over the shards.
    return data, mixed(names[whole]), document[whole], starts[whole], ends[whole]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _parts(names: np.ndarray, bits: int) -> np.ndarray:
    return (names >> np.uint64(64 - bits)).astype(np.int64)


def _gathered(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[list[np.ndarray], list]]:
    """Texts in groups of about :data:`GATHERED_BYTES`, with the given columns of their rows."""
    texts, rows, size = [], [], 0
    for batch in batches:
        for text, *row in zip(batch["text"], *(batch[c] for c in columns)):
            texts.append(_bytes(text))
            rows.append(row)
            size += len(texts[-1])
            if size >= GATHERED_BYTES:
                yield texts, list(zip(*rows))
                texts, rows, size = [], [], 0
    if texts:
        yield texts, list(zip(*rows))


def _named(bits: int):
    """The names of all documents of a group, one row per partition."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, (keys,) in _gathered(batches, ["key"]):
            _, names, document, _, _ = named_stretches(texts)
            order = np.argsort(names, kind="stable")
            names, document = names[order], document[order]
            once = np.append(True, (names[1:] != names[:-1]) | (document[1:] != document[:-1]))[: len(names)]
            yield dealt(names[once], np.array(keys, np.int64)[document[once]])

    def dealt(names: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
        cuts = np.searchsorted(_parts(names, bits), np.arange((1 << bits) + 1))
        rows = []
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own, index = np.unique(keys[a:b], return_inverse=True)
                rows.append((part, names[a:b].tobytes(), index.astype(np.uint16 if len(own) < 65536 else np.uint32).tobytes(), own.tobytes()))
        return pd.DataFrame(rows, columns=["part", "names", "documents", "keys"])

    return name


def _shared(part: pd.DataFrame) -> pd.DataFrame:
    """Names found in more than one document, by document."""
    names = [np.frombuffer(n, np.uint64) for n in part["names"]]
    keys = []
    for index, own in zip(part["documents"], part["keys"]):
        own = np.frombuffer(own, np.int64)
        keys.append(own[np.frombuffer(index, np.uint16 if len(own) < 65536 else np.uint32)])
    names, keys = np.concatenate(names), np.concatenate(keys)
    order = np.argsort(names)
    names, keys = names[order], keys[order]
    same = names[1:] == names[:-1]
    common = np.append(same, False) | np.append(False, same)
    names, keys = names[common], keys[common]
    order = np.argsort(keys, kind="stable")
    names, keys = names[order], keys[order]
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return pd.DataFrame({"key": keys[cuts], "names": [n.tobytes() for n in np.split(names, cuts[1:])] if len(keys) else []})


_STRETCH_COLUMNS = ["part", "keys", "ranks", "starts", "lengths", "text"]


def _stretches(bits: int):
    """The text behind shared names, gathered per shard; rows without text hold stretches that go whole."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts, (keys, ranks, wanted) in _gathered(batches, ["key", "rank", "names"]):
            data, names, document, starts, ends = named_stretches(texts)
            # A name shared by one document is shared by all that have it.
            shared = np.isin(names, np.frombuffer(b"".join(n for own in wanted for n in own), np.uint64))
            names, document, starts, lengths = names[shared], document[shared], starts[shared], (ends - starts)[shared] + LENGTH - 1
            offsets = np.cumsum([0, *map(len, texts)])[document]
            columns = [np.array(keys, np.int64)[document], np.array(ranks, np.int64)[document], starts - offsets, lengths]
            led = _earliest_copies(data, starts, lengths, columns[1])
            yield dealt(data, names[led], starts[led], lengths[led], [c[led] for c in columns])
            if not led.all():
                # Spread by document: a passage that many share makes no large shard.
                part = int(columns[0][~led][0]) % (1 << bits)
                yield pd.DataFrame([(part, *(c[~led].tobytes() for c in columns), None)], columns=_STRETCH_COLUMNS)

    def dealt(data: np.ndarray, names: np.ndarray, starts: np.ndarray, lengths: np.ndarray, columns: list[np.ndarray]) -> pd.DataFrame:
        part = _parts(names, bits)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange((1 << bits) + 1))
        rows = []
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own = order[a:b]
                rows.append((p, *(c[own].tobytes() for c in columns), _taken(data, starts[own], lengths[own]).tobytes()))
        return pd.DataFrame(rows, columns=_STRETCH_COLUMNS)

    return gather


def _earliest_copies(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether no equal stretch of ``data`` has a smaller rank."""
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(data[a : a + n].tobytes(), len(numbers)) for a, n in zip(starts.tolist(), lengths.tolist())], np.int64)
    first = np.full(len(numbers), _LAST)
    np.minimum.at(first, which, ranks)
    return ranks == first[which]


def _taken(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``data``, one after the other."""
    return data[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]


def _earliest(text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For every place of ``text``, the smallest rank of the equal strings of 50 bytes."""
    lowest = np.empty(len(text), np.int64)
    held = np.empty(0, np.int64)
    for suffixes, shared in suffix_order(text, LENGTH):
        # A group may go on in the next batch: hold back the last one.
        first = np.append(np.zeros(len(held), bool), shared < LENGTH)
        first[0] = True
        suffixes = np.append(held, suffixes)
        starts = np.flatnonzero(first)
        done = starts[-1]
        if done:
            least = np.minimum.reduceat(ranks[suffixes[:done]], starts[:-1])
            lowest[suffixes[:done]] = np.repeat(least, np.diff(starts))
        held = suffixes[done:]
    if len(held):
        lowest[held] = ranks[held].min()
    return lowest


def _numbers(rows: pd.DataFrame, *columns: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[c]), np.int64) for c in columns]


def _repeated_runs(shard: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that an earlier document has: document, start and end."""
    keys, ranks, starts, lengths = _numbers(shard, "keys", "ranks", "starts", "lengths")
    text = np.frombuffer(b"".join(shard["text"]), np.uint8)
    # Equal stretches are sorted once, for their earliest document. UTF-8 has no
    # byte 255, so it can stand for 0, which ends a stretch.
    ends = np.cumsum(lengths)
    stretches = [text[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(s, len(numbers)) for s in stretches])
    first = np.full(len(numbers), _LAST)
    np.minimum.at(first, which, ranks)
    sizes = np.array([len(s) + 1 for s in numbers])
    joined = np.frombuffer(b"\0".join(s.replace(b"\0", b"\xff") for s in numbers) + b"\0", np.uint8)
    lowest = _earliest(joined, np.repeat(first, sizes))
    # Back to the stretches. Those with an earlier copy go whole, the others where a string has one.
    led = ranks == first[which]
    own_keys, own_ranks, own_starts, counts = keys[led], ranks[led], starts[led], lengths[led] - LENGTH + 1
    begins = (np.cumsum(sizes) - sizes)[which[led]]
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = lowest[np.repeat(begins, counts) + offset] < np.repeat(own_ranks, counts)
    stretch, start = np.repeat(np.arange(len(counts)), counts)[repeated], (np.repeat(own_starts, counts) + offset)[repeated]
    new = np.append(True, (np.diff(stretch) != 0) | (np.diff(start) != 1))[: len(start)]
    last = np.append(new[1:], True)[: len(start)]
    return (
        np.concatenate([own_keys[stretch[new]], keys[~led]]),
        np.concatenate([start[new], starts[~led]]),
        np.concatenate([start[last] + LENGTH, (starts + lengths)[~led]]),
    )


def _repeats(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs that go, by document."""
    settled = shard["text"].isna()
    key, start, length = _numbers(shard[settled], "keys", "starts", "lengths")
    end = start + length
    if not settled.all():
        key, start, end = (np.concatenate(pair) for pair in zip((key, start, end), _repeated_runs(shard[~settled])))
    order = np.lexsort((start, key))
    key, runs = key[order], np.stack([start[order], end[order]], 1)
    cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return pd.DataFrame({"key": key[cuts], "runs": [r.tobytes() for r in np.split(runs, cuts[1:])] if len(cuts) else []})


def removed_spans(runs: list[bytes] | None) -> np.ndarray:
    """Overlapping and touching runs merged: rows of start and end."""
    spans = np.frombuffer(b"".join(runs if runs is not None else []), np.int64).reshape(-1, 2)
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(new[1:], True)]], 1)


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["runs"]):
            data, spans = _bytes(text), removed_spans(runs)
            edges = np.concatenate([[0], spans.ravel(), [len(data)]]).reshape(-1, 2)
            kept = b"".join(data[a:b].tobytes() for a, b in edges)
            rows.append((doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), spans.ravel()))
        frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        yield frame


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find the bytes of ``docs`` (doc_id, text, any other columns) that an earlier document has.

    Returns one row per input row: doc_id; n_bytes of the UTF-8 text; n_removed;
    n_spans (maximal removed runs); kept_sha256 of the remaining bytes; and
    removed, the runs as start and end in turn.  A null text is empty.  Null ids
    come after all others and not before each other; rows with one doc_id don't
    remove each other's text; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("rank"))
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // SHARD_BYTES).bit_length())
    named = rows.select("key", "text").mapInPandas(_named(bits), "part bigint, names binary, documents binary, keys binary")
    shared = staged(named.groupBy("part").applyInPandas(_shared, "key bigint, names binary"), "shared-names")
    wanted = shared.groupBy("key").agg(F.collect_list("names").alias("names"))
    stretches = (
        rows.join(wanted, "key").select("key", "rank", "text", "names")
        .mapInPandas(_stretches(bits), "part bigint, keys binary, ranks binary, starts binary, lengths binary, text binary")
    )
    repeats = staged(stretches.groupBy("part").applyInPandas(_repeats, "key bigint, runs binary"), "repeated-runs")
    runs = repeats.groupBy("key").agg(F.collect_list("runs").alias("runs"))
    return rows.join(runs, "key", "left").select("doc_id", "text", "runs").mapInPandas(
        _cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, removed array<bigint>"
    )
