"""Repair of broken conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns that are blank or repeat an earlier one go; others may
be kept, given the other role or removed, and empty turns may be added.  Each
edit has a price, so the best repair is a shortest path through a lattice whose
nodes are (turns read, role of the last turn kept).

The path is found by auction: it is extended along arcs that its end's price can
pay and drawn back, with a higher price, where none can be paid.  Prices never
exceed the true cost to the end, and along the finished path they equal it.  So
the arcs of all cheapest repairs are known, and the alphabetically first of them
is read off arc by arc.

Prices take one letter per turn.  The texts of a conversation are only ever
read as a sorted stream, so it may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged

DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5

#: Role that the last turn kept had: none yet, system, user or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER_KEPT = {"s": {_NONE: _SYSTEM}, "u": {_NONE: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEXT = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

#: What it costs to end the conversation after each role: a missing answer, or a missing pair, is added.
_END_COSTS = (0, 2 * INSERT, INSERT, 0)

#: Turns per lattice; longer conversations are solved in pieces, the last one first.
_PIECE = 256

#: Turns whose letters travel in one row.
_BLOCK = 4096


def _arcs(letter: str) -> list[list[tuple[str, int, int, int]]]:
    """Edits of a turn after each role, in alphabetical order: initial, cost, turns read, role then."""
    cut_off = CUT_OFF if letter.isupper() else 0
    out = []
    for last in range(4):
        arcs = [("D", DELETE, 1, last), ("I", INSERT, 0, _NEXT[last])]
        if letter != "-":
            if last in _AFTER_KEPT.get(letter.lower(), {}):
                arcs.append(("K", cut_off, 1, _AFTER_KEPT[letter.lower()][last]))
            arcs.append(("R", RENAME + cut_off, 1, _NEXT[last]))
        out.append(arcs)
    return out


#: By letter: the role's initial, upper case if the text is cut off, x for other roles, - if the turn has to go.
_ARCS = {letter: _arcs(letter) for letter in "suaxSUAX-"}


class Lattice:
    """Edits of some turns, given what the rest of the conversation costs after each role."""

    def __init__(self, letters: str, rest: tuple[int, ...]):
        self._letters = letters
        # No repair is cheaper than its turns' cheapest edits, so prices may start there.
        floor, prices = min(rest), [list(rest)]
        for letter in reversed(letters):
            floor += 0 if letter.islower() else DELETE
            prices.append([floor] * 4)
        self._prices = prices[::-1]
        self._settled = {(len(letters), last) for last in range(4)}

    def cost(self, at: int, last: int) -> int:
        """The least cost from a node to the conversation's end, found by auction."""
        prices, settled, letters = self._prices, self._settled, self._letters
        path = [(at, last)]
        while path[-1] not in settled:
            i, q = path[-1]
            best, node = min((cost + prices[i + step][to], (i + step, to)) for _, cost, step, to in _ARCS[letters[i]][q])
            if prices[i][q] == best:
                path.append(node)
            else:
                prices[i][q] = best
                if len(path) > 1:
                    path.pop()
        settled.update(path)
        return prices[at][last]

    def edits(self, last: int) -> tuple[list[str], int]:
        """The alphabetically first of the cheapest repairs, as edits per turn, and the role after them."""
        out, at, edit = [], 0, ""
        left = self.cost(0, last)
        while at < len(self._letters):
            for initial, cost, step, to in _ARCS[self._letters[at]][last]:
                if cost + self._prices[at + step][to] == left and cost + self.cost(at + step, to) == left:
                    break
            edit, at, last, left = edit + initial, at + step, to, left - cost
            if step:
                out.append(edit)
                edit = ""
        return out, last


@lru_cache(maxsize=1 << 16)
def cheapest_repair(letters: str) -> tuple[int, tuple[str, ...]]:
    """Cost and edits of a conversation given as one letter per turn.

    Each turn has a string of initials: Insert for turns added before it, then
    Delete, Keep or Rerole; turns added at the end follow the last turn's own.
    """
    pieces = [letters[i : i + _PIECE] for i in range(0, len(letters), _PIECE)]
    rests = [_END_COSTS]
    for piece in reversed(pieces[1:]):
        lattice = Lattice(piece, rests[-1])
        rests.append(tuple(lattice.cost(0, last) for last in range(4)))
    edits, last, total = [], _NONE, 0
    for piece, rest in zip(pieces, reversed(rests)):
        lattice = Lattice(piece, rest)
        total = total or lattice.cost(0, last)
        own, last = lattice.edits(last)
        edits += own
    if edits:
        edits[-1] += "I" * (_END_COSTS[last] // INSERT)
    return total, tuple(edits)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Number every conversation's turns and name the first fault of each: blank, duplicate or truncated.

    Turns are ordered by ``turn``, nulls first, then role and text.  Null roles and texts are empty.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return turns.withColumn("fault", fault).select(
        "*",
        F.row_number().over(order).cast("long").alias("place"),
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        (~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(order), F.col("turn") - 1)).alias("new_turn"),
    )


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits per block of turns, from the letters of each conversation, sorted."""

    def planned(conversation, letters: str) -> pd.DataFrame:
        cost, edits = cheapest_repair(letters)
        blocks = range(0, len(edits), _BLOCK)
        return pd.DataFrame({
            "conv_id": pd.array([conversation] * len(blocks), "Int64"), "place": list(blocks),
            "cost": [cost if i == 0 else 0 for i in blocks], "edits": [list(edits[i : i + _BLOCK]) for i in blocks],
        })

    current, letters = None, []
    for batch in batches:
        out = []
        for conversation, own in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["letters"]):
            if letters and conversation != current:
                out.append(planned(current, "".join(letters)))
                letters = []
            current = conversation
            letters.append(own)
        if out:
            yield pd.concat(out)
    if letters:
        yield planned(current, "".join(letters))


def repair_plans(marked: DataFrame) -> DataFrame:
    """The edits of every conversation in blocks: conv_id, place (turns before the block), cost and edits."""
    block = F.floor((F.col("place") - 1) / _BLOCK).alias("block")
    letters = marked.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns"))
    letters = letters.select(F.col("conv_id").cast("long").alias("conv_id"), "block", F.array_join("turns.letter", "").alias("letters"))
    # A number of its own keeps Spark from putting small rows with much work into one task.
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return letters.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(
        _plan, "conv_id bigint, place bigint, cost bigint, edits array<string>"
    )


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits; each block's come before its turns."""
    edits, first, last = [], 0, _NONE
    for batch in batches:
        out = []
        for conversation, place, role, text, planned in zip(*(batch[c] for c in ("conv_id", "place", "role", "text", "edits"))):
            if planned is not None:
                edits, first = planned, place + 1
                last = last if place else _NONE
                continue
            for initial in edits[place - first]:
                if initial == "K":
                    last = _AFTER_KEPT[role[0]][last]
                    out.append((conversation, role, text))
                elif initial != "D":
                    last = _NEXT[last]
                    out.append((conversation, _ROLE[last], text if initial == "R" else ""))
        yield pd.DataFrame(out, columns=["conv_id", "role", "text"]).astype({"conv_id": "Int64"})


def _repaired(marked: DataFrame, plans: DataFrame) -> DataFrame:
    none = F.lit(None)
    turns = marked.select(F.col("conv_id").cast("long").alias("conv_id"), (F.col("place") * 2).alias("rank"), "place", "role", "text", none.cast("array<string>").alias("edits"))
    plan = plans.select("conv_id", (F.col("place") * 2 + 1).alias("rank"), "place", none.cast("string").alias("role"), none.cast("string").alias("text"), "edits")
    rows = turns.unionByName(plan).repartition("conv_id").sortWithinPartitions("conv_id", "rank")
    return rows.mapInPandas(_apply, "conv_id bigint, role string, text string")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, role, text) of conversations (conv_id, turn, role, text, any other columns).

    Every conversation stands in one partition, in order.  Rows with a null
    conv_id form one conversation; an empty table gives no rows.
    """
    marked = staged(marked_turns(turns), "marked-turns")
    return _repaired(marked, staged(repair_plans(marked), "repair-plans"))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash each conversation's turns as they pass."""
    current, digest, done = None, None, []
    for batch in batches:
        for conversation, role, text in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"]):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "replace"))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})
        done = []
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation, one row each.

    Returns conv_id; gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated and illegal (roles that may not follow each
    other); the cost of the cheapest repair; audit, its edits' initials; and
    repaired_sha256, of the repaired ``role:text`` lines.  ``conversations`` may
    name further conv_ids to report on, which have no turns.
    """
    marked = staged(marked_turns(turns), "marked-turns")
    plans = staged(repair_plans(marked), "repair-plans")
    faults = marked.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    blocks = F.transform(F.array_sort(F.collect_list(F.struct("place", "edits"))), lambda b: F.array_join(b["edits"], ""))
    repairs = plans.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(blocks, "").alias("audit"))
    digests = _repaired(marked, plans).mapInPandas(_digest, "conv_id bigint, repaired_sha256 string")
    every = faults.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select(F.col("conv_id").cast("long"))).distinct()
    for i, part in enumerate((faults, repairs, digests)):
        part = part.withColumnRenamed("conv_id", f"own{i}")
        every = every.join(part, F.col("conv_id").eqNullSafe(F.col(f"own{i}")), "left").drop(f"own{i}")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *counts, "audit", "repaired_sha256"
    )
