"""Tree encoding and token alignment against the tokenizer libraries used plainly."""

import hashlib
import os
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cardwatch.llm import token_alignment, tree_bpe
from cardwatch.llm.packing import SPLIT_PATTERN

FILES = os.environ["TOKENIZER_DIR"]
RANKS, DEFINITION, MODEL = (os.path.join(FILES, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))

#: Pieces of text that meet badly: white space of all kinds, contractions, letters of several bytes, strings of special tokens.
PIECES = ["a", "ab", "the", "ing", " ", "  ", "\n", "\t", "'", "'re", "r", "e", "12", "...", "==", "é", "é", "世界", "😀", "\U0001f6d9",
          "\xa0", "　", "\x00", "▁", "<s>", "<|endoftext|>", "<0x41>", "A", "ZZ"]


def made_up_texts(n: int, longest: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(draw.sample(PIECES, draw.choice([2, 4, len(PIECES)])), k=draw.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as f:
        return tree_bpe.read_ranks(f.read())


@pytest.fixture(scope="module")
def plain(ranks):
    import tiktoken

    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_joined_pieces_equal_the_whole(ranks, plain):
    encoder = tree_bpe.TreeEncoder(ranks)
    for i, text in enumerate(made_up_texts(4000, 50)):
        ids = encoder.encode(text, block=1 + i % 11).tolist()
        assert ids == plain.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_long_words_are_encoded_in_halves(ranks, plain, monkeypatch):
    monkeypatch.setattr(tree_bpe, "_HALVED", 4)
    encoder = tree_bpe.TreeEncoder(ranks)
    draw = random.Random(6)
    for _ in range(3000):
        word = "".join(draw.choices(draw.choice(["ab", "aab", "acgt", "theringson"]), k=draw.randrange(5, 200)))
        assert encoder.word_ids(word.encode()) == plain.encode_ordinary(word)


def test_documents_long_and_short(spark, ranks, plain):
    texts = [None, "", "Short text.", "Short text.", "word " * 300, "x" * 1000, " " * 500 + "end"]
    docs = spark.createDataFrame([(None if i == 2 else i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {(r["doc_id"], tuple(r["ids"])) for r in tree_bpe.encoded_documents(docs, RANKS, block=64).collect()}
    assert got == {(None if i == 2 else i, tuple(plain.encode_ordinary(t or ""))) for i, t in enumerate(texts)}
    assert tree_bpe.encoded_documents(docs.limit(0), RANKS).count() == 0
    for row in tree_bpe.encoding_digests(docs.filter("doc_id is not null"), RANKS).collect():
        text = texts[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def aligner():
    with open(DEFINITION, encoding="utf-8") as a, open(MODEL, "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


def plainly_aligned(aligner, text):
    """Tokens placed by adding up their bytes; None where a tokenizer changes the text."""
    a = aligner._a.encode(" " + text, add_special_tokens=False).ids
    b = aligner._b.encode(text)
    a_tokens, b_tokens = [aligner._a_bytes[i] for i in a], [aligner._b_bytes[i] for i in b]
    if not text or {b"".join(a_tokens), b"".join(b_tokens)} != {(" " + text).encode()}:
        return None
    a_ends, b_ends = np.cumsum([len(t) for t in a_tokens]).tolist(), np.cumsum([len(t) for t in b_tokens]).tolist()
    groups, pairs, i, j = [], [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        pairs.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return len(a), len(b), ";".join(groups), pairs


def test_alignment_equals_plain_byte_counting(aligner):
    texts = made_up_texts(3000, 15)
    for text, words in zip(texts, aligner.align(texts)):
        got = None
        if words:
            pairs = [(int(p) >> 32, int(p) & 0xFFFFFFFF) for w in words for p in w.pairs]
            got = sum(w.n_a for w in words), sum(w.n_b for w in words), ";".join(w.groups for w in words), pairs
        assert got == plainly_aligned(aligner, text)


def test_links_are_counted_over_the_corpus(spark, aligner, monkeypatch):
    texts = [None, "", "▁ changed", "The cat sat.", "The cat sat.", "Une été, 世界 \U0001f6d9!", "cat cats catamaran", " ", "x  "]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    plain = [plainly_aligned(aligner, t or "") for t in texts]
    counts = {}
    for p in plain:
        for pair in p[3] if p else []:
            counts[pair] = counts.get(pair, 0) + 1
    top = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    want = []
    for i, p in enumerate(plain):
        n_a, n_b, groups, pairs = p or (0, 0, "", [])
        best = sum(counts[pair] == top[pair[1]] for pair in pairs)
        digest = hashlib.sha256(groups.encode()).hexdigest() if p else ""
        want.append((i, n_a, n_b, len(pairs), len(pairs), best, sum(counts[pair] for pair in pairs), digest))
    got = token_alignment.aligned_documents(docs, DEFINITION, MODEL).collect()
    assert sorted(map(tuple, got)) == want
    links = {(r["a_id"], r["b_id"]): r["links"] for r in token_alignment.linked_ids(docs, DEFINITION, MODEL).collect()}
    assert links == counts
    assert token_alignment.aligned_documents(docs.limit(0), DEFINITION, MODEL).count() == 0


def test_encoded_rows_are_handed_on_in_parts():
    with open(os.path.join(FILES, "byte_bpe_50k.tiktoken"), "rb") as f:
        table = SimpleNamespace(value=f.read())
    batch = pd.DataFrame({"doc_id": range(2500), "text": ["two words"] * 2500})
    parts = list(tree_bpe._short_encoder(table)([batch]))
    assert max(map(len, parts)) <= 1000
    assert [i for part in parts for i in part["doc_id"]] == list(range(2500))
