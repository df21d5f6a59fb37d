"""The five fraud rules.

Each rule maps facts and master data to hits ``(trans_id, trans_date,
fraud_type_id)``, one row per distinct non-NULL ``trans_id``, for a half-open
window ``[start, end)``.  All joins are inner on exact text, so a transaction
with an unknown card never hits.  Thresholds are keyword arguments.

The two sequence rules compare an account's consecutive transactions.  An
account may be very busy (a corporate card can carry a large share of all
rows), so the sequence is not sorted as one partition: rows are cut into time
buckets per account, and the rows of the last look-back span of each bucket
are copied into the next one as context.  Every hit needs its predecessors
within the look-back, so each bucket sees every predecessor its own rows can
use and the hits equal those of one unbroken sequence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions.parsing import day_after_midnight, midnight, ntz
from cardwatch.operators.asof import terminal_at_time

_EPOCH = dt.datetime(1970, 1, 1)

#: What tells attempts of the same time and id apart, so that the amount-guessing rule gives the same hits every time.
_ATTEMPT = ["amt", "oper_result"]


def _ts(value: dt.datetime) -> Column:
    return ntz(value)


def in_window(start: dt.datetime | None, end: dt.datetime | None, lookback: dt.timedelta = dt.timedelta(0)) -> Column:
    """``trans_date`` in ``[start - lookback, end)``; an open side when a bound is None."""
    cond = F.col("trans_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("trans_date") >= _ts(start - lookback))
    if end is not None:
        cond = cond & (F.col("trans_date") < _ts(end))
    return cond


def one_per_transaction(hits: DataFrame, fraud_type_id: int) -> DataFrame:
    """One hit per non-NULL ``trans_id`` (the earliest time if a repeated id differs)."""
    return _earliest(hits.withColumn("fraud_type_id", F.lit(fraud_type_id).cast("int")))


def _earliest(hits: DataFrame) -> DataFrame:
    return (
        hits.filter(F.col("trans_id").isNotNull())
        .groupBy("trans_id", "fraud_type_id")
        .agg(F.min("trans_date").alias("trans_date"))
        .select("trans_id", "trans_date", "fraud_type_id")
    )


def with_accounts(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Facts with the account of their card (inner join on the exact card number)."""
    return facts.join(cards.select("card_num", "account"), "card_num", "inner")


def numbered_accounts(cards: DataFrame, slices: int = 4096) -> DataFrame:
    """``card_num`` and its ``account`` as a number: equal texts have the same one, different texts never.

    Accounts are dealt over ``slices`` by their hash and counted in each, so no task sees all of them.
    """
    dealt = cards.select("card_num", "account", F.pmod(F.xxhash64("account"), F.lit(slices)).alias("_slice"))
    place = F.dense_rank().over(Window.partitionBy("_slice").orderBy("account"))
    return dealt.select("card_num", (place.cast("long") * slices + F.col("_slice")).alias("account"))


def _flagged(owned: DataFrame, since: Column, fraud_type_id: int) -> DataFrame:
    return owned.select("card_num", since.alias("flagged_from"), F.lit(fraud_type_id).cast("int").alias("fraud_type_id"))


def _contracts(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cards with their account's ``valid_to`` and ``client``."""
    return cards.select("card_num", "account").join(accounts.select("account", "valid_to", "client"), "account", "inner")


def _passports(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Cards with their client's passport and its expiry."""
    c = clients.select(F.col("client_id").alias("client"), "passport_num", "passport_valid_to")
    return _contracts(cards, accounts).join(c, "client", "inner")


def cards_with_expired_passport(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                                fraud_type_id: int = schemas.PASSPORT_FRAUD) -> DataFrame:
    """Cards and the midnight after their client's passport was last valid; a NULL expiry never expires."""
    return _flagged(_passports(cards, accounts, clients), day_after_midnight(F.col("passport_valid_to")), fraud_type_id)


def cards_with_blocked_passport(cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame,
                                respect_entry_dt: bool = False, fraud_type_id: int = schemas.PASSPORT_FRAUD) -> DataFrame:
    """Cards of clients whose passport is on the blacklist, flagged always or from the listing day on."""
    entry = midnight(F.min("entry_dt")) if respect_entry_dt else F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    listed = blacklist.groupBy("passport_num").agg(entry.alias("listed_from"))
    return _flagged(_passports(cards, accounts, clients).join(listed, "passport_num", "inner"), F.col("listed_from"), fraud_type_id)


def cards_with_expired_contract(cards: DataFrame, accounts: DataFrame,
                                fraud_type_id: int = schemas.CONTRACT_FRAUD) -> DataFrame:
    """Cards and the midnight after their account's contract was last valid; a NULL ``valid_to`` never expires."""
    return _flagged(_contracts(cards, accounts), day_after_midnight(F.col("valid_to")), fraud_type_id)


def hits_of_flagged_cards(facts: DataFrame, flagged: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Transactions made with a flagged card at or after its ``flagged_from``.

    Few cards are flagged before the window ends, so the facts meet one small
    table, once for all rules whose flagged cards are passed together.
    """
    if end is not None:
        flagged = flagged.filter(F.col("flagged_from") < _ts(end))
    since = flagged.filter(F.col("flagged_from").isNotNull()).groupBy("card_num", "fraud_type_id").agg(F.min("flagged_from").alias("flagged_from"))
    rows = facts.filter(in_window(start, end)).select("trans_id", "trans_date", "card_num").join(since, "card_num", "inner")
    return _earliest(rows.filter(F.col("trans_date") >= F.col("flagged_from")))


def passport_expired(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                     start: dt.datetime | None, end: dt.datetime | None,
                     fraud_type_id: int = schemas.PASSPORT_FRAUD) -> DataFrame:
    """Type 1: a transaction from midnight after the passport's last valid day.

    The stated day is still valid; a NULL expiry never expires.  Operation
    type and result do not matter.
    """
    return hits_of_flagged_cards(facts, cards_with_expired_passport(cards, accounts, clients, fraud_type_id), start, end)


def passport_blocked(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                     blacklist: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
                     respect_entry_dt: bool = False, fraud_type_id: int = schemas.PASSPORT_FRAUD) -> DataFrame:
    """Type 1: the client's passport is on the blacklist (exact text).

    By default the listing date does not matter, so transactions made before
    the listing are flagged too; ``respect_entry_dt`` flags only those made on
    or after the listing day.
    """
    flagged = cards_with_blocked_passport(cards, accounts, clients, blacklist, respect_entry_dt, fraud_type_id)
    return hits_of_flagged_cards(facts, flagged, start, end)


def contract_expired(facts: DataFrame, cards: DataFrame, accounts: DataFrame,
                     start: dt.datetime | None, end: dt.datetime | None,
                     fraud_type_id: int = schemas.CONTRACT_FRAUD) -> DataFrame:
    """Type 2: a transaction from midnight after the account contract's last valid day.

    Needs no client row; a NULL ``valid_to`` never expires.
    """
    return hits_of_flagged_cards(facts, cards_with_expired_contract(cards, accounts, fraud_type_id), start, end)


def _bucketed(rows: DataFrame, lookback: dt.timedelta, bucket: dt.timedelta) -> DataFrame:
    """Rows tagged with a time bucket, plus context copies of each bucket's last look-back span.

    ``_own`` is false on the copies, which exist only to give the next
    bucket's first rows their predecessors.
    """
    if bucket < lookback:
        raise ValueError("the bucket must be at least as long as the look-back")
    width, span = int(bucket.total_seconds()), int(lookback.total_seconds())
    secs = F.timestamp_diff("SECOND", ntz(_EPOCH), F.col("trans_date"))
    b = F.floor(secs / F.lit(width)).cast("long")
    # One pass: every row goes to its own bucket, and rows of a bucket's last
    # look-back span also to the next one.
    targets = F.when(secs >= (b + 1) * width - span, F.array(b, b + 1)).otherwise(F.array(b))
    spread = rows.select("*", F.posexplode(targets).alias("_copy", "_bucket"))
    return spread.withColumn("_own", F.col("_copy") == 0).drop("_copy")


def _sequence_window(tiebreak: list[str], *kinds: str) -> Window:
    order = [F.col("trans_date").asc(), F.col("trans_id").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    return Window.partitionBy("account", "_bucket", *kinds).orderBy(*order)


def different_cities(facts: DataFrame, cards: DataFrame, history: DataFrame,
                     start: dt.datetime | None, end: dt.datetime | None,
                     max_gap: dt.timedelta = dt.timedelta(minutes=60),
                     bucket: dt.timedelta = dt.timedelta(hours=6),
                     fraud_type_id: int = schemas.CITY_FRAUD) -> DataFrame:
    """Type 3: the account's previous transaction was in another city at most ``max_gap`` earlier.

    Cities are those of the terminal version in force at each transaction;
    transactions without a card or a version drop out before ordering.  The
    account's rows across all its cards are ordered by time, then id.  Rows
    from ``max_gap`` before the window are read, and hits among them count.
    A NULL city neither hits nor lets the next row hit.
    """
    rows = facts.filter(in_window(start, end, max_gap)).select("trans_id", "trans_date", "card_num", "terminal")
    located = terminal_at_time(with_accounts(rows, cards), history, ("terminal_city",))
    seq = _bucketed(located, max_gap, bucket)
    marked = seq.withColumn("_moved", _changes_city(_sequence_window(["terminal_city"]), max_gap))
    return one_per_transaction(marked.filter(F.col("_own") & F.col("_moved")), fraud_type_id)


def _changes_city(w: Window, max_gap: dt.timedelta) -> Column:
    """Whether a row's city differs from that of the row before it, given the window over its account's located rows."""
    is_other = F.col("terminal_city") != F.lag("terminal_city").over(w)
    return F.coalesce(is_other & (F.col("trans_date") - F.lag("trans_date").over(w) <= F.lit(max_gap)), F.lit(False))


def amount_guessing(facts: DataFrame, cards: DataFrame,
                    start: dt.datetime | None, end: dt.datetime | None,
                    chain_length: int = 3, within: dt.timedelta = dt.timedelta(minutes=20),
                    bucket: dt.timedelta = dt.timedelta(hours=2),
                    operations: tuple[str, ...] = ("PAYMENT", "WITHDRAW"),
                    fraud_type_id: int = schemas.AMOUNT_FRAUD) -> DataFrame:
    """Type 4: consecutive attempts with strictly falling amounts, rejected until the last succeeds.

    Among the account's payments and withdrawals (other operations are removed
    before ordering), the last of ``chain_length`` consecutive rows is flagged
    when amounts fall strictly, every earlier row is ``REJECT``, the last is
    ``SUCCESS`` and the chain spans at most ``within``.  A longer chain hits
    when its last ``chain_length`` rows do.  Rows from ``within`` before the
    window are read, and hits among them count.
    """
    if chain_length < 2:
        raise ValueError("a chain has at least two attempts")
    rows = (
        facts.filter(in_window(start, end, within) & F.col("oper_type").isin(*operations))
        .select("trans_id", "trans_date", "card_num", *_ATTEMPT)
    )
    seq = _bucketed(with_accounts(rows, cards), within, bucket)
    marked = seq.withColumn("_guessed", _ends_guessing(_sequence_window(_ATTEMPT), chain_length, within))
    return one_per_transaction(marked.filter(F.col("_own") & F.col("_guessed")), fraud_type_id)


def _ends_guessing(w: Window, chain_length: int, within: dt.timedelta) -> Column:
    """Whether a row is the accepted last attempt of a chain, given the window over its account's attempts."""
    amounts = [F.col("amt"), *[F.lag("amt", k).over(w) for k in range(1, chain_length)]]
    cond = F.col("oper_result") == "SUCCESS"
    for k in range(1, chain_length):
        cond = cond & (F.lag("oper_result", k).over(w) == "REJECT") & (amounts[k] > amounts[k - 1])
    cond = cond & (F.col("trans_date") - F.lag("trans_date", chain_length - 1).over(w) <= F.lit(within))
    return F.coalesce(cond, F.lit(False))


def all_rules(facts: DataFrame, cards: DataFrame, flagged: DataFrame, history: DataFrame,
              start: dt.datetime | None, end: dt.datetime | None, max_gap: dt.timedelta, chain_length: int,
              within: dt.timedelta, operations: tuple[str, ...] = ("PAYMENT", "WITHDRAW")) -> DataFrame:
    """The hits of :func:`hits_of_flagged_cards`, :func:`different_cities` and :func:`amount_guessing` together.

    Facts are many, so they move once for each thing they meet: their card, the
    versions of their terminal, and their account's sequence.  The first two are
    hashed in each partition, which leaves the facts in their order of time; in
    that order they take half the space on their way.  The card comes first, as
    a short account number goes on in place of two long texts.
    """
    lookback = max(max_gap, within)
    is_attempt = in_window(start, end, within) & F.col("oper_type").isin(*operations)
    rows = facts.filter(in_window(start, end, lookback)).select(
        "trans_id", "trans_date", "card_num", "terminal", F.coalesce(is_attempt, F.lit(False)).alias("_attempt"),
        *[F.when(is_attempt, F.col(c)).alias(c) for c in _ATTEMPT])

    if end is not None:
        flagged = flagged.filter(F.col("flagged_from") < _ts(end))
    flag = F.struct("fraud_type_id", "flagged_from")
    known = numbered_accounts(cards).select(
        "card_num", F.struct("account").alias("_owner"), F.lit(None).cast("struct<fraud_type_id:int,flagged_from:timestamp_ntz>").alias("_flag"))
    flags = flagged.select("card_num", F.lit(None).cast(known.schema["_owner"].dataType).alias("_owner"), flag.alias("_flag"))
    by_card = known.unionByName(flags).groupBy("card_num").agg(F.collect_list("_owner").alias("_owners"), F.collect_set("_flag").alias("_flags"))
    due = F.transform(F.filter("_flags", lambda f: f["flagged_from"] <= F.col("trans_date")), lambda f: f["fraud_type_id"])
    rows = rows.join(by_card.hint("shuffle_hash"), "card_num").select(
        "trans_id", "trans_date", "terminal", "_attempt", *_ATTEMPT,
        F.when(in_window(start, end) & (F.size(due) > 0), due).alias("_due"), F.explode("_owners").alias("_owner"),
    ).withColumn("account", F.col("_owner.account")).drop("_owner")

    versions = history.groupBy(F.col("terminal_id").alias("terminal")).agg(
        F.collect_list(F.struct("effective_from", "effective_to", "terminal_city")).alias("_versions"))
    in_force = F.filter("_versions", lambda v: F.col("trans_date").between(v["effective_from"], v["effective_to"]))
    cities = F.transform(in_force, lambda v: v["terminal_city"])
    rows = rows.join(versions, "terminal", "left").select(
        "trans_id", "trans_date", "account", "_attempt", *_ATTEMPT, "_due", F.posexplode_outer(cities).alias("_version", "terminal_city"))

    seq = _bucketed(rows, lookback, max(lookback, dt.timedelta(hours=6))).withColumns({
        # A transaction with several versions in force is still one attempt.
        "_attempt": F.col("_attempt") & (F.coalesce("_version", F.lit(0)) == 0),
        "_located": in_window(start, end, max_gap) & F.col("_version").isNotNull(),
    }).drop("_version").repartition("account", "_bucket")
    guessed = F.col("_attempt") & _ends_guessing(_sequence_window(_ATTEMPT, "_attempt"), chain_length, within)
    moved = F.col("_located") & _changes_city(_sequence_window(["terminal_city"], "_located"), max_gap)
    types = F.array_compact(F.concat(
        F.coalesce("_due", F.array().cast("array<int>")),
        F.array(F.when(guessed, schemas.AMOUNT_FRAUD), F.when(moved, schemas.CITY_FRAUD)),
    ))
    judged = seq.withColumn("_types", types).filter("_own")
    return _earliest(judged.select("trans_id", "trans_date", F.explode("_types").alias("fraud_type_id")))
