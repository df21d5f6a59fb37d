"""Exact, near, line and passage deduplication against brute force on small odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from cardwatch.llm import near_dedup, shingles
from cardwatch.llm.components import connected_components
from cardwatch.llm.exact_dedup import exact_duplicates, without_exact_copies
from cardwatch.llm.line_dedup import repeated_units, without_units
from cardwatch.llm.near_dedup import near_duplicates, without_near_copies
from cardwatch.llm.substring_dedup import LENGTH, repeated_passages
from cardwatch.llm.suffix_order import suffix_order

LINE = "one two three four five six seven eight nine ten eleven."


def odd_rows():
    """Made-up texts: nulls, blanks, repeats, a null id, a long text and near copies."""
    words = [f"w{i}" for i in range(400)]
    draw = random.Random(3)
    base = draw.choices(words, k=120)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "ab"), (5, "ab"), (None, "a  b!"), (6, "x" * 5000), (7, LINE + "\n" + LINE)]
    for i in range(10, 40):
        copy = base.copy()
        for at in draw.sample(range(120), i % 9):
            copy[at] = "new" + str(i)
        rows.append((i, " ".join(copy).capitalize()))
    return [*rows, (50, "tail " + " ".join(base[20:60]) + " \x00 end"), (51, "é" * 60), (52, "z" + "é" * 60)]


def test_exact_copies(documents):
    rows = odd_rows()
    got = exact_duplicates(documents(*rows)).collect()
    assert len(got) == len(rows)
    texts = {}
    for i, t in rows:
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): g for t, g in texts.items()}
    for r in got:
        group = by_sha[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(group), None if min(group)[1] else min(group)[2])
    assert sum(r.kept for r in got) == len(by_sha)
    left = without_exact_copies(documents(*rows))
    assert left.count() == len(by_sha) and left.columns == documents(*rows).columns


def on_one_template():
    """Made-up texts that share most words with all others, and a few more with their neighbours."""
    draw = random.Random(4)
    frame = [f"t{i}" for i in range(90)]
    return [(i, " ".join([*frame, *(f"g{i // 4}-{k}" for k in range(20)), *(f"own{i}-{k}" for k in range(draw.randrange(20)))])) for i in range(60)]


@pytest.mark.parametrize("rows, block", [(odd_rows(), 500), (on_one_template(), 5)])
def test_near_copies(documents, monkeypatch, rows, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = [r for r in rows if r[0] is not None]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, s in sets.items():
            for b, o in sets.items():
                if s and 100 * len(s & o) >= 80 * len(s | o):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(documents(*rows), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert without_near_copies(documents(*rows)).columns == documents(*rows).columns


def test_long_words_are_hashed_whole(monkeypatch):
    assert len(shingles.word_hashes("x" * 5_000_000)) == 1
    draw = random.Random(9)
    texts = ["".join(draw.choices("abc ", [5, 5, 5, 1], k=draw.randrange(80))) for _ in range(300)]
    whole = [shingles.word_hashes(t) for t in texts]
    monkeypatch.setattr(shingles, "_SLICE", 8)
    assert all(np.array_equal(shingles.word_hashes(t), w) for t, w in zip(texts, whole))


def test_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    group = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in range(131):
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == group and len(got) == len(group)


def shared_notices():
    """Made-up documents that quote a few long notices, some under the same or no id."""
    draw = random.Random(8)
    notices = ["".join(draw.choices("abcdefg ", k=k)) for k in (49, 50, 70, 130, 400)]
    ids = [*range(60), None, None, 7, 7]
    return [(i, " ".join(draw.choice([n, n[draw.randrange(20) :], str(draw.random())]) for n in draw.choices(notices, k=4))) for i in draw.sample(ids, len(ids))]


@pytest.mark.parametrize("rows, parts", [(odd_rows(), 8), (shared_notices(), 1), (shared_notices(), 8)])
def test_repeated_passages(documents, rows, parts):
    first = {}
    rank = lambda i: float("inf") if i is None else i
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - LENGTH + 1):
            s = b[k : k + LENGTH]
            first[s] = min(first.get(s, rank(i)), rank(i))
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - LENGTH + 1):
            if first[b[k : k + LENGTH]] < rank(i):
                gone[k : k + LENGTH] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        want.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r)[:5] for r in repeated_passages(documents(*rows).repartition(parts)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_suffix_order_with_queues_on_disk():
    draw = np.random.default_rng(1)
    for depth in (2, 5, 9):
        text = np.append(draw.integers(1, 4, 300), 0).astype(np.uint8)
        suffixes, shared = (np.concatenate(x) for x in zip(*suffix_order(text, depth, in_memory=20)))
        keys = [bytes(text[s : s + depth]).ljust(depth, b"\0") for s in suffixes]
        assert sorted(suffixes) == list(range(300)) and keys == sorted(keys)
        equal = [a == b for a, b in zip(keys, keys[1:])]
        assert equal == list(shared[1:] >= depth)


def test_repeated_lines(documents):
    rows = [(2, "Intro\n" + LINE.upper()), (1, "x " * 3 + "\n  " + LINE), (3, None), (4, "short. short.")]
    got = [tuple(r) for r in repeated_units(documents(*rows)).collect()]
    assert got == [(2, 6, len(LINE), 1, 9)]


@pytest.mark.parametrize("passage", [
    "Call us. We help. Any day! Any time? Just ask. It is free.",
    "Home\nNews\nSports\nWeather\nContact",
    "版权所有，未经许可不得转载。请联系我们。",
    "สงวนลิขสิทธิ์ห้ามคัดลอกโดยไม่ได้รับอนุญาต",
])
def test_repeated_passages_of_short_sentences(documents, passage):
    rows = {1: f"Only the first has this.\n{passage}\nAnd this.", 2: f"The second differs here.\n{passage}\nHere too."}
    spans = {1: [], 2: []}
    for r in repeated_units(documents(*rows.items())).collect():
        spans[r.doc_id].append((r.start, r.length))
    assert without_units(rows[1], spans[1]) == rows[1]
    assert without_units(rows[2], spans[2]).split() == "The second differs here. Here too.".split()


def test_a_passage_that_repeats_itself_stays_once(documents):
    text = "Ho ho. " * 12
    spans = [(r.start, r.length) for r in repeated_units(documents((1, text))).collect()]
    assert without_units(text, spans).split() == ("Ho ho. " * 4).split()


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_passages, repeated_units])
def test_empty_table(documents, operator):
    assert operator(documents((1, "a")).limit(0)).count() == 0
