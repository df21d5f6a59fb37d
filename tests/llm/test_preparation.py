"""Quality rules, personal data, page text, scoring, mixing and packing on small rows."""

import collections
import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import exact_dedup, jobs, lm_scoring, mixing, near_dedup, packing, page_text, personal_data, quality_rules

PROSE = " ".join(f"word{i}" for i in range(60))


def test_quality_rules_follow_their_group(documents):
    clean = [(i, PROSE.replace("word1", f"w{i}x")) for i in range(30)]
    odd = [(100, None), (101, ""), (102, "a b c " * 40), (103, PROSE.replace(" ", "### ")), (104, PROSE)]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(*clean, *odd)).collect()}
    assert all(got[i].kept for i, _ in clean) and got[104].kept
    assert got[100].base_failed and got[101].base_failed and got[102].base_failed and got[102].n_repeat_words == 120
    assert not got[103].kept and not got[103].base_failed and got[103].n_symbols == 59 * 3
    assert quality_rules.good_documents(documents(*clean, *odd)).count() == 31


def test_repeated_words_and_lines(documents):
    draw = random.Random(2)
    rows = [(i, "".join(draw.choice(["a ", "b ", "c\n", "d "]) for _ in range(draw.randrange(40)))) for i in range(40)]
    for r in quality_rules.measured(documents(*rows)).collect():
        text = dict(rows)[r.doc_id]
        w = text.split()
        counts = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if counts[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(inside), len(lines) - len(set(lines)))


def test_personal_data(documents):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "é a.b@mail.example.org, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (234) 555-0100"
    rows = {r.doc_id: r for r in personal_data.personal_data(documents((1, text), (2, None), (3, "1" * 40_000))).collect()}
    spans = [f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in (
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (234) 555-0100"))]
    r = rows[1]
    assert (r.n_email, r.n_ip, r.n_phone) == (1, 1, 1) and set(spans) <= set(r.spans.split(","))
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[3].n_card == 0


def test_personal_data_side_by_side_and_without_plus(documents):
    # Made-up phone numbers; the card numbers are well-known test numbers.
    draw = random.Random(8)
    number = lambda: f"({draw.randrange(200, 999)}) {draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
    rows = [(i, f"some words +1 {number()} and {draw.randrange(10, 99)}.{draw.randrange(10, 99)}.1.{draw.randrange(10, 99)} more") for i in range(200)]
    cards = "é 4111111111111111 5555555555554444 end"
    phone = "some words 1 (415) 555-0100 and more"
    got = {r.doc_id: r for r in personal_data.personal_data(documents(*rows, (500, cards), (501, phone))).collect()}
    assert got[500].spans == "card:2:18,card:19:35"
    assert got[501].spans == "phone:11:27" and got[501].n_phone == 0
    assert all(got[i].spans.count(":") == 4 for i, _ in rows)
    alone = personal_data.personal_data(documents((500, cards))).first()
    assert alone.spans == got[500].spans and alone.n_card == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="menu"><ul><li><a href=/a>Home</a></ul></div>
<div id=content><h1>Head &amp; line</h1><p>First   part, with <b>words</b>.<p>Short.<script>var a="<p>no</p>"</script>
<p>Another, longer paragraph; it has commas, and ends.</div><div class="comments"><p>Reader says, at some length, that this is good.</p></div>
<footer>&copy; Nobody</footer></body></html>"""


def test_page_text(spark):
    want = "Head & line\nFirst part, with words.\nShort.\nAnother, longer paragraph; it has commas, and ends."
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "plain text"), (4, "w", "<p")], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in page_text.extracted_pages(pages).collect()} == {1: want, 2: "", 3: "plain text", 4: ""}


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "post comments-open", "search-page nav-fixed"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_of_wrappers_hide_no_article(wrapper, element):
    page = f"""<body><div class="{wrapper}"><{element}><p>First part, with words, and more of them.<p>Second part; it ends here.</{element}>
    <div id="comments"><p>Nice.</div></div></body>"""
    assert page_text.main_text(page) == "First part, with words, and more of them.\nSecond part; it ends here."


ARTICLE = "<h1>Title</h1><p>First part, with words.</p><p><a href=x>One link.</a></p><p>It ends here.</p>"
COMMENT = "<p>" + "I do not agree, and here is a long comment about it. " * 9 + "</p>"


@pytest.mark.parametrize("page", [
    f"<article>{ARTICLE}</article><section id=comments>{f'<article class=comment>{COMMENT}</article>' * 8}</section>",
    f"<article>{ARTICLE}</article><section id=comments>{f'<article>{COMMENT}</article>' * 8}</section>",
    f"<div class=post>{ARTICLE}</div><div class=comments>{COMMENT * 8}</div>",
    f"<div class=post>{ARTICLE}</div><div class=footer>{COMMENT * 3}</div>",
    f"<form action=x><input name=state><div class=page>{ARTICLE}</div><div class=footer>{COMMENT}</div></form>",
    f"<div class=post>{ARTICLE}</div><form><p>Write to us, we answer soon. Your name:</p></form>",
], ids=["comment articles", "plain comment articles", "comments", "footer", "page in a form", "form below"])
def test_what_surrounds_an_article_goes_however_long(page):
    assert page_text.main_text(f"<body>{page}</body>") == "Title\nFirst part, with words.\nOne link.\nIt ends here."


def test_limits_move_smoothly_with_a_source(documents):
    """A source of its own kind is judged alike with one document more or less."""
    def kept(n):
        short = [(i, PROSE.replace("word", "w") + f" n{i}", "short") for i in range(n)]
        long = [(1000 + i, PROSE.replace("word", "averylongword") + f" n{i}", "long") for i in range(900)]
        return sum(r.kept for r in quality_rules.quality_verdicts(documents(*short, *long)).collect() if r.doc_id < 1000) / n

    assert kept(99) == kept(100)


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_scores(documents, order):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices("a b c d e F g".split(), k=draw.randrange(12)))) for i in range(30)] + [(99, None)]
    words = {i: (t or "").lower().split() for i, t in rows}
    counts = collections.Counter(g for w in words.values() for n in (1, 2, 3) for g in zip(*(w[k:] for k in range(n))))
    total = sum(map(len, words.values()))

    def score(gram):
        if len(gram) == 1:
            return math.log2(counts[gram] / total)
        return math.log2(counts[gram] / counts[gram[:-1]]) if counts[gram] > 1 else math.log2(lm_scoring.BACKOFF) + score(gram[1:])

    for r in lm_scoring.backoff_scores(documents(*rows), order).collect():
        w = words[r.doc_id]
        assert r.log2_score == pytest.approx(sum(score(tuple(w[max(0, k - order + 1) : k + 1])) for k in range(len(w))))


def test_language_scores_see_three_words(spark, documents, monkeypatch):
    rows = [(i, "a b c") for i in range(4)] + [(i, "x b d") for i in range(4, 8)]
    monkeypatch.setattr(jobs, "read_table", lambda *_: documents(*rows))
    # "c" follows "a b" always, but "b" only half of the time.
    for r in jobs.language_scores(spark, "").collect():
        assert r.log2_score == pytest.approx(math.log2(4 / 24))


def test_mix_meets_its_limits(documents):
    tokens = {"big": 900, "small": 90, None: 10}
    mix = mixing.temperature_mix(tokens, max_repeats=3)
    assert min(mix.repeats.values()) == pytest.approx(1) and max(mix.repeats.values()) == pytest.approx(3)
    assert mixing.entropy(mixing.temperature_mix(tokens, None, target_entropy=1.2).weights) == pytest.approx(1.2)
    rows = [(i, "a b c", "big") for i in range(90)] + [(100 + i, "a b c", "small") for i in range(9)] + [(200, None, None)]
    read = collections.Counter(r.doc_id for r in mixing.mixed_order(documents(*rows)).collect())
    assert set(read) == {r[0] for r in rows} and max(read.values()) == 2
    assert mixing.mixed_documents(documents(*rows)).count() == sum(read.values())


def fewest(lengths, size):
    """Fewest sequences by trying all orders of first fit."""
    best = len(lengths)
    for order in itertools.permutations(lengths):
        rooms = []
        for n in order:
            at = next((k for k, r in enumerate(rooms) if r >= n), None)
            if at is None:
                rooms.append(size - n)
            else:
                rooms[at] -= n
        best = min(best, len(rooms))
    return best


def test_dominant_sets_never_cost_a_sequence():
    draw = random.Random(6)
    for _ in range(60):
        lengths = [draw.randint(1, 10) for _ in range(6)]
        left = np.bincount(lengths, minlength=12)
        fixed = sum(b.count for b in packing.dominant_sets(left, 10))
        rest = [n for n, count in enumerate(left) for _ in range(count)]
        assert fixed + (fewest(rest, 10) if rest else 0) == fewest(lengths, 10)


def test_packed_documents(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    rows = [(1, None), (2, "Hello  world's\n\n end "), (2, "again"), (3, "日本語 и русский"), (4, "many words here " * 50), (5, "a\x85b\x1cc")]
    got = packing.packed_documents(documents(*rows), path, size=32, keep_ids=True).collect()
    ids = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.ids
    for i in (1, 3, 4, 5):
        assert ids[i] == [*exact.encode(dict(rows)[i] or "", add_special_tokens=False).ids, 0]
    filled = collections.defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 32 and len(filled) == math.ceil(sum(filled.values()) / 32)


def test_empty_tables(documents, spark):
    none = documents((1, "a")).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (quality_rules.quality_verdicts(none), personal_data.personal_data(none), lm_scoring.backoff_scores(none),
                   mixing.mixed_order(none), packing.packed_documents(none, path)):
        assert result.count() == 0


@pytest.mark.parametrize("stage", [quality_rules.good_documents, exact_dedup.without_exact_copies, near_dedup.without_near_copies, mixing.mixed_documents])
def test_stages_leave_the_callers_columns_alone(documents, stage):
    names = ["_id", "_key", "_sha", "_copy", "a.b", "own", "id", "content", "sha", "rows", "times", "kept", "chars"]
    docs = documents(*((i, f"{PROSE} {i}" if i else PROSE) for i in range(3))).limit(1).withColumns({n: F.lit(n) for n in names})
    rows = stage(docs)
    assert rows.columns == docs.columns
    got = rows.collect()
    assert got and all(tuple(r) == tuple(docs.first()) for r in got)


def test_every_candidate_trains_the_personal_data_trees(spark, monkeypatch):
    class Stop(Exception):
        pass

    def fit(self, examples):
        raise Stop(examples.agg(F.sum("weight")).first()[0])

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", fit)
    # A card number and an address made up for the test.
    text = F.when(F.col("id") % 2 == 0, "card 4111111111111111").otherwise("mail a@b")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    with pytest.raises(Stop) as stopped:
        personal_data.personal_data(docs)
    # Three in ten set the threshold instead; an address of which nothing is known counts less.
    every = 20_000 * 0.7 * (1 + personal_data.UNKNOWN)
    assert abs(stopped.value.args[0] - every) < 0.03 * every
