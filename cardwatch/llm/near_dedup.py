"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

A sketch has one register per hash function.  A register keeps the smallest
hash of the document's shingles, truncated to an exponential scale, so two
sketches merge register by register and agree in about as many registers as
their sets have in common.  Documents that agree in a whole band of registers
are candidates; a joint likelihood estimate drops the hopeless ones, and what
remains is linked only if the full sets say so.

Documents on one template agree in many bands without being near copies.  Where
a band holds many that are still apart, only those are compared that share one
of their rarest shingles, which near copies always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.shingles import mixed, shingle_set
from cardwatch.llm.staging import staged, with_own_columns

#: 32 bands of 4 registers: a pair of similarity 0.8 agrees in no band once in 20 million times.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS

#: Documents of a band that are compared in one piece.
BLOCK = 500

#: Leading bits of a shingle's hash by which its frequency is counted; bounds the table that tasks get.
COUNTED_BITS = 20

#: Ratio of neighbouring register values.
SCALE = 1.001

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Register values of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1000):
        some = shingles[at : at + 1000]
        np.minimum(least, (np.multiply.outer(_MULTIPLIERS, some) ^ (some >> np.uint64(29))).min(1), out=least)
    points = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)  # exponentially distributed
    return np.clip(np.floor(1 - np.log(points) / np.log(SCALE)), -32768, 32767).astype(np.int16)


def likely_similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity at which the share of equal registers is most likely.

    Registers on so fine a scale are equal almost only when the minimum is
    shared, so the likelihood is binomial; the set sizes bound its maximum.
    """
    return np.minimum(equal / REGISTERS, np.minimum(size_a, size_b) / np.maximum(size_a, size_b))


def _sketched(min_words: int):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingle_set(text, min_words)
                if len(own):
                    name = int(np.bitwise_xor.reduce(mixed(own))), int(np.add.reduce(mixed(own ^ np.uint64(1))))
                    rows.append((doc_id, len(own), b"".join(x.to_bytes(8) for x in name), sketch(own).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "name", "registers"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return make


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per band of every sketch, named by its registers."""
    for batch in batches:
        if not len(batch):
            continue
        registers = np.frombuffer(b"".join(batch["registers"]), np.int16).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
        for i in range(ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
        yield pd.DataFrame({
            "node": np.repeat(batch["node"].to_numpy(), BANDS), "slot": np.tile(np.arange(BANDS, dtype=np.int32), len(batch)), "band": keys.ravel().view(np.int64),
        })


def _common(own: bytes, other: bytes) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
    if len(own) > len(other):
        own, other = other, own
    at = np.searchsorted(other, own)
    common = int((other[np.minimum(at, len(other) - 1)] == own).sum())
    return common, len(own) + len(other) - common


def _possible(similarity: np.ndarray, percent: int) -> np.ndarray:
    """Whether a pair of this estimate can reach the limit (five standard deviations)."""
    least = percent / 100
    return similarity >= least - 5 * (least * (1 - least) / REGISTERS) ** 0.5


def _similar(percent: int):
    """Keep pairs whose registers leave the similarity possible and whose full sets reach it."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch[c]), np.int16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            sizes = (batch[c].str.len().to_numpy() // 8 for c in ("set_a", "set_b"))
            batch = batch[_possible(likely_similarity((a == b).sum(1), *sizes), percent)]
            found = [100 * common >= percent * union for common, union in map(_common, batch["set_a"], batch["set_b"])]
            yield batch.loc[np.array(found, bool), ["a", "b"]]

    return keep


def _counted(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    times = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        if len(batch):
            times += np.bincount(_counted(np.frombuffer(b"".join(batch["own"]), np.uint64)), minlength=len(times))
    found = np.flatnonzero(times)
    yield pd.DataFrame({"place": found, "times": times[found]})


def rarest(own: np.ndarray, times: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as it takes to share one with every set of this similarity.

    Similar sets have ``percent`` of either one in common.  In any order that
    holds for all sets, the first of these common shingles comes this early in both.
    """
    return own[np.lexsort((own, times[_counted(own)]))[: len(own) - -(-len(own) * percent // 100) + 1]]


def _rare_shingles(times, percent: int):
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rare = [rarest(np.frombuffer(own, np.uint64), times.value, percent) for own in batch["own"]]
                nodes = batch[["node", "component"]].loc[np.repeat(batch.index, list(map(len, rare)))]
                yield nodes.assign(band=np.concatenate(rare).view(np.int64))

    return name


def _sharing_rare_shingles(apart: DataFrame, percent: int) -> DataFrame:
    """Nodes of ``apart`` (node, component, own) under each of their rarest shingles, as bands of slot -1."""
    counts = apart.select("own").mapInPandas(_frequencies, "place bigint, times bigint").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << COUNTED_BITS, np.int64)
    times[counts["place"].to_numpy()] = counts["times"].to_numpy()
    table = apart.sparkSession.sparkContext.broadcast(times)
    named = apart.mapInPandas(_rare_shingles(table, percent), "node bigint, component bigint, band bigint")
    return staged(named.withColumn("slot", F.lit(-1)), "rare-shingles")


def _torn(placed: DataFrame) -> DataFrame:
    """Bands whose nodes lie in several components, with their number of nodes."""
    ends = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    return ends.filter("low <> high").select("band", "n")


def _links_across(percent: int):
    """Links between the components that meet in the cells of bands, one for each pair that they join."""

    def link_all(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["band", "slot", "row", "column"], ignore_index=True)
        place = cells[["band", "slot", "row", "column"]].to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, (place[1:] != place[:-1]).any(1))), len(cells))
        columns = [cells[c].to_numpy() for c in ("node", "own", "block", "component", "slot")]
        registers = np.frombuffer(b"".join(cells["registers"]), np.int16).reshape(-1, BANDS, ROWS)
        found = [pair for a, b in zip(cuts, cuts[1:]) for pair in link(*(c[a:b] for c in columns), registers[a:b])]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def link(nodes, sets, block, component, slots, registers) -> list[tuple[int, int]]:
        found = []
        if component.min() == component.max():
            return found
        sizes = np.array([len(s) // 8 for s in sets])
        component = np.unique(component, return_inverse=True)[1]
        slot, one_block = slots[0], block.min() == block.max()
        largest = np.bincount(component).argmax()
        for x in np.flatnonzero(component != largest):
            equal = registers == registers[x]
            agree = equal.all(2)
            due = (component != component[x]) & (one_block | (block != block[x]))
            if slot >= 0:  # a pair that shares several bands is compared in the first of them
                due &= (agree.argmax(1) == slot) & agree[:, slot]
            likely = likely_similarity(equal.sum((1, 2)), sizes, sizes[x])
            due &= _possible(likely, percent)
            for y in sorted(np.flatnonzero(due), key=lambda y: -likely[y]):
                if component[y] != component[x]:
                    common, union = _common(sets[x], sets[y])
                    if 100 * common >= percent * union:
                        found.append((nodes[x], nodes[y]))
                        component[component == component[y]] = component[x]
        return found

    return link_all


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents (doc_id, text, any other columns) linked by similar shingle sets.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of ``percent`` or more.  Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable) and kept
    (whether it is that document).  Null and blank texts have no shingles and
    link with nothing, equal texts always link, null ids stand for themselves,
    and an empty table gives no rows.
    """
    sketches = staged(
        docs.select("doc_id", "text").mapInPandas(_sketched(shingle_words), "doc_id bigint, n_shingles bigint, name binary, registers binary"), "sketches"
    )
    # Equal sets are one node, named by its smallest document.
    nodes = staged(
        sketches.filter("name is not null and doc_id is not null").groupBy("name")
        .agg(F.min("doc_id").alias("node"), F.first("registers").alias("registers")),
        "sketch-nodes",
    )
    bands = staged(nodes.select("node", "registers").mapInPandas(_banded, "node bigint, slot int, band bigint"), "sketch-bands")
    shared = staged(bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1"), "shared-bands")

    members = bands.join(shared, "band")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "own": [shingle_set(text, shingle_words).tobytes() for text in batch["text"]]})

    sets = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInPandas(full, "node bigint, own binary")
    sets = staged(sets.join(nodes.select("node", "registers"), "node"), "shingle-sets")

    # First each document against the smallest of its bands: a group of copies
    # is linked without listing its pairs.
    pairs = members.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    sides = [sets.select(F.col("node").alias(c), F.col("own").alias(f"set_{c}"), F.col("registers").alias(f"registers_{c}")) for c in "ab"]
    links = staged(pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(_similar(percent), "a bigint, b bigint"), "verified-links")
    components = staged(connected_components(links), "components")

    # Then, within bands whose documents are still apart, all against all, so
    # that no link is lost. In large bands, rare shingles tell who may be similar.
    placed = staged(
        members.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "band", "slot"), "placed-bands"
    )
    torn = staged(_torn(placed), "torn-bands")
    meeting = placed.join(torn.filter(F.col("n") <= BLOCK), "band")
    crowded = placed.join(torn.filter(F.col("n") > BLOCK), "band").select("node", "component").distinct()
    crowded = staged(crowded.join(sets.select("node", "own"), "node"), "crowded-bands")
    if not crowded.isEmpty():
        rare = _sharing_rare_shingles(crowded, percent)
        meeting = meeting.unionByName(rare.join(_torn(rare), "band"))
    # A large group is cut into blocks that meet in cells.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    meeting = staged(
        meeting.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"row": F.least("block", "other"), "column": F.greatest("block", "other")}),
        "cells",
    )
    heap = F.pmod(F.xxhash64("band", "row", "column"), F.lit(1 + meeting.count() // BLOCK))
    cells = meeting.withColumn("heap", heap).join(sets, "node")
    more = staged(cells.groupBy("heap").applyInPandas(_links_across(percent), "a bigint, b bigint"), "later-links")
    if not more.isEmpty():
        components = staged(connected_components(links.union(more)), "components")

    named = nodes.select("name", F.col("node")).join(components, "node", "left").select("name", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "name", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_copies(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with their own columns.

    Rows that share a doc_id count as one document and stay together.
    """
    gone = near_duplicates(docs, percent, shingle_words).filter("not kept").select("doc_id").distinct()
    return with_own_columns(docs, doc_id=F.col("doc_id")).join(gone, "doc_id", "left_anti").select("own.*")
