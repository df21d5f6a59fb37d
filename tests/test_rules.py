"""The five fraud rules on hand-made rows, and the time-bucketed sequence rules
against an unbucketed brute force."""

import datetime as dt
import random
from decimal import Decimal


from cardwatch import schemas
from cardwatch.operators import rules
from tests.conftest import ts

W = (dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 4))
FACT_SCHEMA = schemas.FACT_TRANSACTIONS


def facts(spark, data):
    return spark.createDataFrame(
        [(i, ts(t), c, op, Decimal(str(a)), res, term) for i, t, c, op, a, res, term in data], FACT_SCHEMA)


def cards(spark, data=(("C1", "A1"), ("C2", "A1"), ("C3", "A2"))):
    return spark.createDataFrame([(c, a, None, None) for c, a in data], schemas.CARDS)


def accounts(spark, data=(("A1", dt.date(2030, 1, 1), "K1"), ("A2", dt.date(2030, 1, 1), "K1"))):
    return spark.createDataFrame([(a, v, k, None, None) for a, v, k in data], schemas.ACCOUNTS)


def clients(spark, data=(("K1", "P1", None),)):
    return spark.createDataFrame([(k, "L", "F", None, None, p, v, "+1", None, None) for k, p, v in data], schemas.CLIENTS)


def history(spark, data):
    return spark.createDataFrame(
        [(t, "POS", c, "addr", ts(f), ts(e), flg) for t, c, f, e, flg in data], schemas.TERMINAL_HISTORY)


def ids(df):
    return sorted(r["trans_id"] for r in df.collect())


def test_contract_expiry_starts_at_next_midnight(spark):
    f = facts(spark, [("1", "2021-03-02 23:59:59", "C1", "PAYMENT", 1, "SUCCESS", "T"),
                      ("2", "2021-03-03 00:00:00", "C1", "DEPOSIT", 1, "REJECT", "T"),
                      ("3", "2021-03-03 00:00:00", "C9", "PAYMENT", 1, "SUCCESS", "T")])
    acc = accounts(spark, [("A1", dt.date(2021, 3, 2), "NOBODY"), ("A2", None, "K1")])
    assert ids(rules.contract_expired(f, cards(spark), acc, *W)) == ["2"]


def test_passport_expiry_and_null(spark):
    f = facts(spark, [("1", "2021-03-02 23:59:59", "C1", "PAYMENT", 1, "SUCCESS", "T"),
                      ("2", "2021-03-03 00:00:00", "C1", "PAYMENT", 1, "SUCCESS", "T"),
                      ("3", "2021-03-03 00:00:00", "C3", "PAYMENT", 1, "SUCCESS", "T")])
    acc = accounts(spark, [("A1", dt.date(2030, 1, 1), "K1"), ("A2", dt.date(2030, 1, 1), "K2")])
    cl = clients(spark, [("K1", "P1", dt.date(2021, 3, 2)), ("K2", "P2", None)])
    assert ids(rules.passport_expired(f, cards(spark), acc, cl, *W)) == ["2"]


def test_blacklist_ignores_listing_date_unless_asked(spark):
    f = facts(spark, [("1", "2021-03-01 10:00:00", "C1", "PAYMENT", 1, "SUCCESS", "T"),
                      ("2", "2021-03-03 00:00:00", "C1", "PAYMENT", 1, "SUCCESS", "T")])
    bl = spark.createDataFrame([("P1", dt.date(2021, 3, 3)), ("P1", dt.date(2021, 3, 3)), ("P1 ", dt.date(2021, 3, 1))],
                               schemas.PASSPORT_BLACKLIST)
    assert ids(rules.passport_blocked(f, cards(spark), accounts(spark), clients(spark), bl, *W)) == ["1", "2"]
    since = rules.passport_blocked(f, cards(spark), accounts(spark), clients(spark), bl, *W, respect_entry_dt=True)
    assert ids(since) == ["2"]


def city_case(spark, data, hist):
    return ids(rules.different_cities(facts(spark, data), cards(spark), history(spark, hist), *W))


HIST = [("TA", "A", "2021-01-01 00:00:00", "2999-12-31 23:59:59", 0),
        ("TB", "B", "2021-01-01 00:00:00", "2999-12-31 23:59:59", 0),
        ("TN", None, "2021-01-01 00:00:00", "2999-12-31 23:59:59", 0)]


def p(i, t, card="C1", term="TA"):
    return (i, t, card, "PAYMENT", 1, "SUCCESS", term)


def test_cities_gap_is_inclusive(spark):
    assert city_case(spark, [p("1", "2021-03-01 10:00:00"), p("2", "2021-03-01 11:00:00", term="TB")], HIST) == ["2"]
    assert city_case(spark, [p("1", "2021-03-01 10:00:00"), p("2", "2021-03-01 11:00:01", term="TB")], HIST) == []


def test_cities_adjacent_rows_only(spark):
    data = [p("1", "2021-03-01 10:00:00"), p("2", "2021-03-01 10:10:00", term="TB"), p("3", "2021-03-01 10:20:00", term="TB")]
    assert city_case(spark, data, HIST) == ["2"]


def test_cities_per_account_not_client(spark):
    same_account = [p("1", "2021-03-01 10:00:00", card="C1"), p("2", "2021-03-01 10:10:00", card="C2", term="TB")]
    other_account = [p("1", "2021-03-01 10:00:00", card="C1"), p("2", "2021-03-01 10:10:00", card="C3", term="TB")]
    assert city_case(spark, same_account, HIST) == ["2"]
    assert city_case(spark, other_account, HIST) == []


def test_cities_unknown_terminal_drops_out_null_city_blocks(spark):
    unknown = [p("1", "2021-03-01 10:00:00"), p("2", "2021-03-01 10:10:00", term="T?"), p("3", "2021-03-01 10:20:00", term="TB")]
    assert city_case(spark, unknown, HIST) == ["3"]
    null_city = [p("1", "2021-03-01 10:00:00"), p("2", "2021-03-01 10:10:00", term="TN"), p("3", "2021-03-01 10:20:00", term="TB")]
    assert city_case(spark, null_city, HIST) == []


def test_cities_look_back_and_ties(spark):
    start = (dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 4))
    data = [p("1", "2021-03-01 23:10:00"), p("2", "2021-03-01 23:40:00", term="TB"), p("3", "2021-03-02 00:05:00")]
    got = ids(rules.different_cities(facts(spark, data), cards(spark), history(spark, HIST), *start))
    assert got == ["2", "3"]
    tie = [p("a", "2021-03-01 10:00:00"), p("b", "2021-03-01 10:00:00", term="TB")]
    assert city_case(spark, tie, HIST) == ["b"]


def test_history_seconds_between_versions_match_nothing(spark):
    hist = [("TA", "A", "2021-01-01 00:00:00", "2021-03-01 23:59:59", 0),
            ("TA", "B", "2021-03-02 00:00:00", "2999-12-31 23:59:59", 0),
            ("TB", "B", "2021-01-01 00:00:00", "2999-12-31 23:59:59", 0)]
    data = [p("1", "2021-03-01 23:30:00", term="TB"), ("2", ts("2021-03-01 23:59:59") + dt.timedelta(milliseconds=500),
                                                        "C1", "PAYMENT", 1, "SUCCESS", "TA")]
    f = spark.createDataFrame([(i, t if isinstance(t, dt.datetime) else ts(t), c, o, Decimal(str(a)), r, te)
                               for i, t, c, o, a, r, te in data], FACT_SCHEMA)
    assert ids(rules.different_cities(f, cards(spark), history(spark, hist), *W)) == []


def a(i, t, amount, result, op="PAYMENT", card="C1"):
    return (i, t, card, op, amount, result, "TA")


def guess(spark, data, **kw):
    return ids(rules.amount_guessing(facts(spark, data), cards(spark), *W, **kw))


def test_amount_guessing_cases(spark):
    base = [a("1", "2021-03-01 10:00:00", 300, "REJECT"), a("2", "2021-03-01 10:10:00", 200, "REJECT")]
    assert guess(spark, base + [a("3", "2021-03-01 10:20:00", 100, "SUCCESS")]) == ["3"]
    assert guess(spark, base + [a("3", "2021-03-01 10:20:01", 100, "SUCCESS")]) == []
    flat = [a("1", "2021-03-01 10:00:00", 300, "REJECT"), a("2", "2021-03-01 10:10:00", 300, "REJECT"),
            a("3", "2021-03-01 10:15:00", 100, "SUCCESS")]
    assert guess(spark, flat) == []
    deposit = base[:1] + [a("d", "2021-03-01 10:05:00", 999, "SUCCESS", op="DEPOSIT")] + base[1:] + \
        [a("3", "2021-03-01 10:20:00", 100, "SUCCESS")]
    assert guess(spark, deposit) == ["3"]
    paid = base[:1] + [a("s", "2021-03-01 10:05:00", 250, "SUCCESS")] + base[1:] + \
        [a("3", "2021-03-01 10:20:00", 100, "SUCCESS")]
    assert guess(spark, paid) == []


def test_amount_guessing_chain_length(spark):
    data = [a("0", "2021-03-01 10:00:00", 50, "REJECT"), a("1", "2021-03-01 10:05:00", 300, "REJECT"),
            a("2", "2021-03-01 10:10:00", 200, "REJECT"), a("3", "2021-03-01 10:15:00", 100, "SUCCESS")]
    assert guess(spark, data) == ["3"]
    assert guess(spark, data, chain_length=4) == []
    four = [a("0", "2021-03-01 10:00:00", 400, "REJECT")] + data[1:]
    assert guess(spark, four, chain_length=4) == ["3"]


def _random_facts(seed: int, n: int = 600):
    rnd = random.Random(seed)
    out = []
    t0 = dt.datetime(2021, 3, 1)
    for i in range(n):
        t = t0 + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400 // 40) * 40)
        out.append((f"{i:05d}", t, rnd.choice(["C1", "C2", "C3"]), rnd.choice(["PAYMENT", "WITHDRAW", "DEPOSIT"]),
                    Decimal(rnd.choice([100, 200, 300, 400])), rnd.choice(["REJECT", "SUCCESS"]),
                    rnd.choice(["TA", "TB", "TN", "T?"])))
    return out


def test_time_buckets_do_not_change_hits(spark):
    f = spark.createDataFrame(_random_facts(7), FACT_SCHEMA)
    c, h = cards(spark), history(spark, HIST)
    huge = dt.timedelta(days=400)
    for gap, small in [(dt.timedelta(minutes=60), dt.timedelta(minutes=60)), (dt.timedelta(minutes=60), dt.timedelta(hours=3))]:
        assert ids(rules.different_cities(f, c, h, *W, max_gap=gap, bucket=small)) == \
            ids(rules.different_cities(f, c, h, *W, max_gap=gap, bucket=huge))
    for length in (3, 4):
        got = ids(rules.amount_guessing(f, c, *W, chain_length=length, bucket=dt.timedelta(minutes=20)))
        want = ids(rules.amount_guessing(f, c, *W, chain_length=length, bucket=huge))
        assert got == want
    assert len(ids(rules.different_cities(f, c, h, *W, bucket=huge))) > 0


def test_sequence_rules_plan_has_no_cartesian_product(spark):
    f = spark.createDataFrame(_random_facts(3, 50), FACT_SCHEMA)
    plan = rules.different_cities(f, cards(spark), history(spark, HIST), *W)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_account_numbers_stand_for_their_texts(spark):
    texts = [f"A{i % 700}" for i in range(900)] + [None, None]
    numbered = rules.numbered_accounts(spark.createDataFrame([(str(i), a) for i, a in enumerate(texts)], "card_num string, account string"), slices=16)
    pairs = {(texts[int(r["card_num"])], r["account"]) for r in numbered.collect()}
    assert len(pairs) == len({a for a, _ in pairs}) == len({n for _, n in pairs}) == 701
