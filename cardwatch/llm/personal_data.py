"""Finding personal data: strict rules plus boosted trees over loose candidates.

Strict patterns with checks (Luhn, number of digits, value of each part) give
the base spans.  They read the longest run of digits and miss what stands side
by side, and phone numbers only with a plus sign.  So loose patterns propose
candidates besides: addresses, and of every number each group of digits and each
join of neighbouring groups.  Boosted trees learn which formats and contexts hold
valid card numbers and phone numbers whose plus sign they don't see, and a
threshold calibrated on held-out candidates selects further spans.  Everything
runs on DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged

# A match can only begin where a run begins or the last match ended.  Saying so
# keeps long runs without a match from being scanned once per character.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_VALUE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"



def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: Per kind, in the order of the result: what the text must contain, pattern, and check of a match.
RULES = {
    "email": ("@", _EMAIL, lambda v: F.length(v) > 0),
    "ip": (".", _IP, lambda v: F.regexp_like(v, F.lit(_IP_VALUE))),
    "card": ("", _CARD, lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
    "phone": ("+", _PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
}

#: Loose patterns for candidates: anything around an @, and seven digits or more with separators.
CANDIDATES = {
    "address": ("@", r"(?:\G|(?<![^\s@<>()\[\],;\"]))[^\s@<>()\[\],;\"]++@[^\s@<>()\[\],;\"]++"),
    "number": ("", r"[+(]{0,2}+[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"),
}

#: Share of held-out candidates of one score that must be right for the score to count.
PRECISION = 0.95

#: Weight of a candidate of which nothing is known: it may be a phone number without a plus sign.
UNKNOWN = 0.05

#: Digits of a candidate, from local phone numbers to the longest card numbers.
FEWEST_DIGITS, MOST_DIGITS = 7, 19

#: Usual writing of card numbers: valid ones count without the trees.
_USUAL_CARD = r"^(?:[0-9]{16,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4,7})$"

_CONTEXT_WORDS = "(?i)(tel|phone|fon|call|mobile|fax|card|visa|mail|contact|ip)[^a-z]*$"


def _matches(text: Column, kind: str, needed: str, pattern: str) -> Column:
    """All matches in order, each with the text's length since the match before and its context."""

    def with_gaps(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda value, nth: F.struct(
                F.lit(kind).alias("kind"),
                nth.alias("nth"),
                F.length(F.get(gaps, nth)).alias("gap"),
                value.alias("value"),
                F.right(F.get(gaps, nth), F.lit(16)).alias("before"),
                F.left(F.get(gaps, nth + 1), F.lit(4)).alias("after"),
            ),
        )

    found = F.transform(F.array(F.split(text, pattern, -1)), with_gaps)[0]
    return F.when(F.contains(text, F.lit(needed)) & F.regexp_like(text, F.lit("[0-9@]")), found)


def located_spans(docs: DataFrame) -> DataFrame:
    """Matches of all patterns with their place: row, kind, start, end, value, before, after.

    ``row`` numbers the documents; the table also holds doc_id and, once per
    document, a row of kind null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = {kind: (needed, pattern) for kind, (needed, pattern, _) in RULES.items()} | CANDIDATES
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,value:string,before:string,after:string>>")
    found = F.concat(*(F.coalesce(_matches(text, kind, *p), none) for kind, p in patterns.items()))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    return staged(rows, "personal-data-matches")


def _placed(found: DataFrame) -> DataFrame:
    """One row per match with start and end in code points."""
    each = found.select("row", F.explode("found").alias("m")).select("row", "m.*")
    ends = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    return each.withColumn("end", ends.cast("long")).withColumn("start", F.col("end") - F.length("value"))


def _number_parts(numbers: DataFrame) -> DataFrame:
    """Groups of digits and joins of neighbouring groups in every number, with their place and context."""
    groups = F.arrays_zip(
        F.split("value", "[0-9]+", -1).alias("gap"), F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)).alias("digits")
    )
    signed = F.startswith("value", F.lit("+")) & RULES["phone"][2](F.col("value"))
    each = numbers.select("row", F.col("start").alias("run"), "before", "after", signed.alias("signed"), F.posexplode(groups).alias("nth", "group"))
    each = each.filter("group.digits is not null").select("*", "group.*")
    in_run = Window.partitionBy("row", "run").orderBy("nth")
    size = F.length("gap") + F.length("digits")
    each = each.select(
        "row", "run", "nth", "signed", "after",
        (F.col("run") + F.sum(size).over(in_run) - F.length("digits")).alias("start"),
        F.when(F.col("nth") == 0, F.col("before")).otherwise(F.lag("digits").over(in_run)).alias("before"),
        F.col("gap").alias("lead"),
        F.collect_list(F.struct("gap", "digits")).over(in_run.rowsBetween(0, MOST_DIGITS)).alias("groups"),
    )
    joined = each.withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.size("groups"), F.lit(MOST_DIGITS)))))
    rest = F.array_join(F.transform(F.slice("groups", 2, F.col("n") - 1), lambda g: F.concat(g["gap"], g["digits"])), "")
    joined = joined.withColumn("value", F.concat(F.col("groups")[0]["digits"], rest))
    bracket = F.endswith("lead", F.lit("(")) & F.contains("value", F.lit(")"))
    opened = bracket | F.endswith("lead", F.lit("+"))
    last = F.col("n") == F.size("groups")
    return joined.filter(F.length(_digits(F.col("value"))).between(FEWEST_DIGITS, MOST_DIGITS)).select(
        "row", F.lit("number").alias("kind"), (F.col("start") - opened.cast("int")).alias("start"), (F.col("start") + F.length("value")).alias("end"),
        F.when(bracket, F.concat(F.lit("("), "value")).otherwise(F.col("value")).alias("value"),
        # The sign before a number is what the strict rule goes by, so it is no context.
        F.when(F.col("nth") == 0, F.col("before")).otherwise(F.concat("before", "lead")).alias("before"),
        F.when(last, F.col("after")).otherwise(F.col("groups")[F.col("n")]["gap"]).alias("after"),
        # A phone number without its sign, or without its country code too.
        (F.col("signed") & last & (F.col("nth") <= 1)).alias("phone"),
    )


def _valid_card(value: Column) -> Column:
    return F.regexp_like(value, F.lit(f"^{_CARD}$")) & RULES["card"][2](value)


def _features(candidates: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers, and whether it is known to be personal data."""
    v, before, after = F.col("value"), F.col("before"), F.col("after")
    count = lambda pattern: F.regexp_count(v, F.lit(pattern))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    address = F.col("kind") == "address"
    card = flag(~address & _valid_card(v))
    label = F.when(address, flag(F.regexp_like(v, F.lit(_EMAIL)))).otherwise(F.greatest(card, flag(F.col("phone"))))
    return candidates.withColumns({
        "n_chars": F.length(v), "n_digits": count("[0-9]"), "n_runs": count("[0-9]+"), "n_letters": count("[A-Za-z]"),
        # The strict rule for addresses goes by the dots.
        "n_dots": F.when(address, 0).otherwise(count("[.]")),
        "n_spaces": count(" "), "n_hyphens": count("-"), "brackets": count("[()]"),
        "at": count("@"), "joined_before": flag(F.regexp_like(before, F.lit("[A-Za-z0-9]$"))), "joined_after": flag(F.regexp_like(after, F.lit("^[A-Za-z0-9]"))),
        "named": flag(F.regexp_like(before, F.lit(_CONTEXT_WORDS))), "quoted": flag(F.regexp_like(before, F.lit("[=\"']$"))),
        "card": card, "label": label.cast("double"), "dice": F.pmod(F.xxhash64("row", "kind", "start", "end"), F.lit(1_000_000)),
    })


FEATURES = ["n_chars", "n_digits", "n_runs", "n_letters", "n_dots", "n_spaces", "n_hyphens", "brackets", "at", "joined_before", "joined_after", "named", "quoted"]


def _apart(candidates: DataFrame, base: DataFrame) -> DataFrame:
    """The candidates with ``known``: whether they overlap a base span."""
    both = candidates.withColumn("base", F.lit(False)).unionByName(base.select("row", "start", "end", "base"), allowMissingColumns=True)
    by_start = Window.partitionBy("row").orderBy("start")
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    known = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return both.withColumn("known", known).filter("not base").drop("base")


def selected_candidates(spans: DataFrame, base: DataFrame) -> DataFrame:
    """Candidates apart from the base spans that are valid cards as usually written, or that the trees find likely: row, kind, start, end."""
    addresses = spans.filter("kind = 'address'").select("row", "kind", "start", "end", "value", "before", "after", F.lit(False).alias("phone"))
    candidates = addresses.unionByName(_number_parts(spans.filter("kind = 'number'")))
    table = staged(_features(_apart(candidates, base)), "personal-data-candidates")
    sizes = table.agg(*(F.count_if((F.col("label") == n) & ~_held_out()).alias(f"of_{n}") for n in (0, 1))).first()
    usual = (F.col("card") == 1) & F.regexp_like("value", F.lit(_USUAL_CARD))
    # More digits than a phone number has are a card number or nothing.
    possible = ~F.col("known") & ((F.col("at") > 0) | (F.col("n_digits") <= 15) | (F.col("card") == 1))
    chosen = table.filter(possible & usual)
    if sizes["of_0"] and sizes["of_1"]:  # trees need an example of each
        chosen = _likely(table, possible, usual)
    kind = F.when(F.col("at") > 0, "email").when(F.col("n_digits") >= 16, "card").otherwise("phone")
    # Of overlapping candidates the first counts, and of those that start together the longest.
    entry = F.struct("start", (-F.col("end")).alias("back"), kind.alias("kind"))
    none = F.struct(F.lit(-1).cast("long").alias("reach"), F.array().cast("array<struct<start:bigint,back:bigint,kind:string>>").alias("kept"))
    one = lambda done, s: F.when(s["start"] >= done["reach"], F.struct((-s["back"]).alias("reach"), F.array_append(done["kept"], s).alias("kept"))).otherwise(done)
    rows = chosen.groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    return rows.select("row", F.explode(F.aggregate("found", none, one)["kept"]).alias("s")).select("row", "s.kind", "s.start", (-F.col("s.back")).alias("end"))


def _held_out() -> Column:
    """Rows that set the threshold instead of training the trees."""
    return F.pmod(F.col("dice"), F.lit(10)) < 3


def _likely(table: DataFrame, possible: Column, usual: Column) -> DataFrame:
    """Possible candidates that are usual or that trees trained on the table's labels score high enough.

    All candidates train the trees or set the threshold.  Those with the same
    features and label count as one example with the sum of their weights.
    """
    weight = F.when((F.col("label") == 0) & ~F.col("known") & (F.col("n_digits") <= 15) & (F.col("joined_before") + F.col("joined_after") == 0), UNKNOWN).otherwise(1.0)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    alike = table.withColumn("weight", weight).groupBy(*FEATURES, "label", _held_out().alias("held_out")).agg(F.sum("weight").alias("weight"))
    examples = assembled(staged(alike, "personal-data-examples"))
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(examples.filter("not held_out").select("features", "label", "weight"))
    likely = lambda frame: model.transform(frame).withColumn("percent", F.floor(100 * vector_to_array("probability")[1]).cast("int"))
    by_percent = likely(examples.filter("held_out")).groupBy("percent").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).collect()
    threshold = 101
    for r in sorted(by_percent, key=lambda r: -r["percent"]):
        if r["right"] < PRECISION * r["all"]:
            break
        threshold = r["percent"]
    return likely(assembled(table.filter(possible))).filter(usual | (F.col("percent") >= threshold))


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs`` (doc_id, text, any other columns).

    Returns one row per input row: doc_id; n_email, n_ip, n_card and n_phone,
    counts of base spans; base_sha256, the digest of their list; and spans, the
    list of all spans as kind:start:end in code points, by kind and start.  A
    null text is empty, repeated rows stay repeated, an empty table gives no rows.
    """
    found = located_spans(docs)
    spans = _placed(found)
    valid = F.lit(False)
    for kind, (_, _, check) in RULES.items():
        valid = F.when(F.col("kind") == kind, check(F.col("value"))).otherwise(valid)
    base = spans.filter(valid).select("row", "kind", "start", "end", F.lit(True).alias("base"))
    every = base.unionByName(selected_candidates(spans, base).withColumn("base", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, RULES)), F.col("kind"))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    entry = F.struct(order.alias("order"), "start", "end", "kind")
    per_row = every.groupBy("row").agg(
        *(F.count_if((F.col("kind") == kind) & F.col("base")).alias(f"n_{kind}") for kind in RULES),
        listed(F.collect_list(F.when(F.col("base"), entry))).alias("base_spans"),
        listed(F.collect_set(entry)).alias("spans"),
    )
    return found.select("doc_id", "row").join(per_row, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
