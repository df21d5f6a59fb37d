"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from cardwatch.llm import conversations
from cardwatch.llm.conversations import cheapest_repair, repair_report, repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


@lru_cache(maxsize=None)
def searched(letters: str, done: str = "", adds: int = 0) -> tuple[int, str]:
    """Least cost, then first initials, over every way to edit the turns; ``done`` holds the roles so far."""
    options = []
    if not letters and re.fullmatch("(s?(ua)+)?", done):
        options.append((0, ""))
    last = done[-1:] if done[-1:] != "" else ""
    for role in "ua" if adds < 2 else "":
        if last + role not in ("uu", "aa", "a", "sa"):
            cost, rest = searched(letters, (done + role)[-2:] if not done.startswith("s") else done + role, adds + 1)
            options.append((cost + 5, "I" + rest))
    if letters:
        first, rest = letters[0], letters[1:]
        cut = 5 if first.isupper() else 0
        steps = [("D", 2, "")]
        if first != "-":
            steps += [("K", cut, first.lower())] + [("R", 1 + cut, r) for r in "ua"]
        for initial, price, role in steps:
            now = done + role
            if re.match("^(s?(ua)*u?)$", now):
                cost, more = searched(rest, now, 0)
                options.append((cost + price, initial + more))
    return min(options, default=(10**6, ""))


def test_equals_search_over_all_short_conversations():
    for n in range(5):
        for letters in itertools.product("suaxUA-", repeat=n):
            cost, edits = cheapest_repair("".join(letters))
            assert (cost, "".join(edits)) == searched("".join(letters))
            assert len(edits) == n


def test_long_conversations_are_solved_in_pieces(monkeypatch):
    draw = random.Random(3)
    for _ in range(200):
        letters = "".join(draw.choices("suaxSUAX-", (1, 9, 9, 1, 1, 2, 2, 1, 2), k=draw.randrange(1, 60)))
        cheapest_repair.cache_clear()
        whole = cheapest_repair(letters)
        monkeypatch.setattr(conversations, "_PIECE", 4)
        cheapest_repair.cache_clear()
        assert cheapest_repair(letters) == whole
        monkeypatch.setattr(conversations, "_PIECE", 256)
    cheapest_repair.cache_clear()


@pytest.fixture()
def turns(spark):
    return spark.createDataFrame([
        (1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hello there.", ""), (1, 2, "assistant", "Good day!", ""),
        (1, 2, "assistant", "Good day!", ""), (1, 5, "user", "What time is it", ""), (1, 6, "assistant", "Noon.", ""),
        (2, None, "user", "One.", ""), (2, None, "tool", "Two.", ""),
        (3, 1, None, None, ""), (3, 1, "assistant", " \t", ""),
        (None, 0, "user", "Who?", ""), (None, 1, "assistant", "No one.", ""),
    ], SCHEMA)


def test_report_names_faults_and_repair(spark, turns):
    rows = {r["conv_id"]: r for r in repair_report(turns, spark.createDataFrame([(9,)], "conv_id bigint")).collect()}
    assert set(rows) == {1, 2, 3, 9, None}

    def of(i):
        return tuple(rows[i])[1:-1]

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    # Without the question that is cut off, one answer has to go too: the first, as the edits come first in the alphabet.
    assert of(1) == (2, 0, 1, 1, 1, 6, "KKDDDK")
    assert rows[1]["repaired_sha256"] == digest("system:Be brief.", "user:Hello there.", "assistant:Noon.")
    assert of(2) == (0, 0, 0, 0, 1, 2, "RR")
    assert rows[2]["repaired_sha256"] == digest("user:Two.", "assistant:One.")
    assert of(3) == (0, 2, 0, 0, 1, 4, "DD")
    assert rows[3]["repaired_sha256"] == rows[9]["repaired_sha256"] == digest()
    assert of(9) == (0, 0, 0, 0, 0, 0, "")
    assert of(None) == (0, 0, 0, 0, 0, 0, "KK")


def test_repaired_turns(spark, turns):
    rows = [tuple(r) for r in repaired_conversations(turns.filter("conv_id = 1")).collect()]
    assert rows == [(1, "system", "Be brief."), (1, "user", "Hello there."), (1, "assistant", "Noon.")]
    assert repaired_conversations(turns.limit(0)).count() == 0


def test_conversation_longer_than_a_block(spark):
    long = spark.range(9001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = repair_report(long).first()
    assert (row["cost"], row["audit"]) == (2, "K" * 9000 + "D")
