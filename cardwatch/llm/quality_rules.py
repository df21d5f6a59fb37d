"""Quality rules whose limits follow the corpus.

Fixed cutoffs fit one language and one kind of site.  Here each measure of a
document is compared with the documents of its own language and source: their
distribution is kept in quantile sketches, which merge across partitions, and a
document fails when it lies far outside the middle half of its group.
Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.staging import staged, with_own_columns

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Documents with fewer words say too little to be judged or used.
MIN_WORDS = 50

#: Measures compared within a group, each with the smallest distance from the
#: quartiles that counts as far.  It keeps groups of near-identical documents
#: from rejecting small differences.
MEASURES = {"word_length": 1.5, "symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.4}

#: A value is far outside when it is this many interquartile ranges beyond a quartile.
FAR = 4.0

#: Documents with which a language and source sets one half of its own limits.
HALF_TRUSTED = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """Words of the array that lie in a three-word window found at least twice."""

    def covered(at: Column) -> Column:
        """Length of the union of three-word windows at sorted positions."""
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        """Positions of windows equal to a neighbour in sorted order."""
        same = lambda w, k: (w["hash"] == F.get(windows, k + 1)["hash"]) | (w["hash"] == F.get(windows, k - 1)["hash"])
        found = F.filter(windows, lambda w, k: F.coalesce(same(w, k), F.lit(False)))
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    def found_in(hashes: Column) -> Column:
        """Most texts repeat no window, and a set shows that sooner than sorting."""
        windows = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        counted = _let(F.sort_array(windows), lambda ordered: _let(repeated(ordered), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(counted)

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(2), F.size(w) - 1), lambda i: F.xxhash64(w[i - 2], w[i - 1], w[i]))

    return _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(_let(hashed(w), found_in)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def measured(docs: DataFrame) -> DataFrame:
    """Counts per document: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.split(F.btrim(text, F.lit(" \t\n\v\f\r")), WHITE_SPACE)
    counts = {
        "n_words": F.regexp_count(text, F.lit(WORD)),
        "word_chars": F.length(F.regexp_replace(text, WHITE_SPACE, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_lines": F.regexp_count(text, F.lit("\n")) + 1,
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_window_words(words),
    }
    return docs.select("doc_id", "lang", "source", content_key(), *(c.cast("long").alias(name) for name, c in counts.items()))


def content_key() -> Column:
    """Tells rows with one doc_id but other contents apart."""
    return F.xxhash64("text", "lang", "source").alias("content")


def _measures() -> dict[str, Column]:
    """The measures of :data:`MEASURES`; null where a document has no words."""
    n_words, word_chars = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))
    return {
        "word_length": F.col("word_chars") / n_words,
        "symbol_share": F.col("n_symbols") / word_chars,
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / n_words,
    }


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per language and source.

    A group's quartiles are blended with those of its language, whose sketch is
    the merger of its groups' sketches.  The group's share grows evenly with its
    documents and is one half at :data:`HALF_TRUSTED`.
    """
    measures = _measures()
    sketches = staged(
        counts.groupBy("lang", "source").agg(
            F.count("*").alias("n_docs"), *(F.kll_sketch_agg_double(measure.cast("double")).alias(name) for name, measure in measures.items())
        ),
        "quality-sketches",
    )
    by_language = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in measures))
    limits = []
    for name, least in MEASURES.items():
        trust = F.col("n_docs") / (F.col("n_docs") + HALF_TRUSTED)
        own, all_own = (
            [F.when(F.kll_sketch_get_n_double(s) > 0, F.kll_sketch_get_quantile_double(s, F.lit(q))) for q in (0.25, 0.75)] for s in (name, f"all_{name}")
        )
        low, high = (trust * F.coalesce(a, b) + (1 - trust) * b for a, b in zip(own, all_own))
        reach = F.greatest(FAR * (high - low), F.lit(least))
        limits += [(low - reach).alias(f"{name}_from"), (high + reach).alias(f"{name}_to")]
    return sketches.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *limits
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source, any other columns).

    Returns one row per input row: doc_id, content (see :func:`content_key`),
    the counts, base_failed and kept.  ``base_failed`` marks texts of fewer than
    50 words or with more than half of the words in repeated three-word windows;
    the others are kept unless a measure lies outside the limits of their group.
    Null languages and sources form groups of their own; a null text has no
    words and fails; an empty table gives no rows.
    """
    counts = staged(measured(docs), "quality-counts")
    limits = adaptive_limits(counts)
    inside = F.lit(True)
    for name, measure in _measures().items():
        inside &= F.coalesce(measure.between(F.col(f"{name}_from"), F.col(f"{name}_to")), F.lit(True))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return counts.join(limits, same_group, "left").select(
        "doc_id", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with their own columns."""
    kept = quality_verdicts(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("content").alias("kept_content")).distinct()
    keyed = with_own_columns(docs, id=F.col("doc_id"), content=content_key())
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content"))
    return keyed.join(kept, same, "left_semi").select("own.*")
