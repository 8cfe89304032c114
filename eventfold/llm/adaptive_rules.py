"""Quality rules whose limits follow each language and source.

What is a normal share of symbols or of repeated phrases differs between a forum and an
encyclopedia. So limits are not fixed: a quantile sketch per language and source records how
each measure is spread there, and a document fails where it lies far above the middle of its
own group. Junk must not set the norm for its source: middle and spread are read from the
lower half of the sketch, and only as far up as the values follow each other without a gap.
Sketches merge, so groups with few documents use the sketch of their language, or of the whole
corpus. All measures are computed by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.corpus import read_documents, text_or_empty
from eventfold.session import checkpointed

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Groups with fewer documents use a wider group's sketch.
MIN_GROUP = 200
#: A limit lies this many times the spread above the middle.
SPREADS = 8.0
#: Each measure with the least spread that is assumed, so that a uniform group fails nobody.
MEASURES = {"symbol_share": 0.01, "duplicate_line_share": 0.04, "repeated_share": 0.05}
#: Ranks of the sketch from the lowest documents to the middle.
LOWER_HALF = [i / 20 for i in range(1, 11)]
LOWER_QUARTILE = LOWER_HALF.index(0.25)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    def windows(hashes: Column) -> Column:
        places = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda h, i: F.struct(
            F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("window"), i.alias("at")))
        return F.sort_array(places)

    def places(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: w["window"].eqNullSafe(F.get(windows, i - 1)["window"])
                         | w["window"].eqNullSafe(F.get(windows, i + 1)["window"]))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(starts, none, lambda sum_, at: F.struct(
            (sum_["words"] + F.least(F.lit(3), at - sum_["last"])).alias("words"), at.alias("last")), lambda sum_: sum_["words"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: _let(windows(h), lambda w: covered(places(w))))


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each document; a null text has no words."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counts = _let(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    rows = documents.select(
        "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
        counts.alias("by_word"), by_line.alias("by_line"),
        F.char_length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    return rows.select("doc_id", "lang", "source", "by_word.*", "by_line.*", "word_chars", "n_symbols")


def _shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))})


def _limit(sketch: Column, least: float) -> Column:
    """The highest value that is normal in a group, however much of the group is junk.

    Where more than half is junk, the values jump before the middle is reached; the last value
    below the jump then stands for it.
    """
    def from_lowest(values: Column) -> Column:
        middle = F.aggregate(values, values[0], lambda last, value: F.when(value - last <= SPREADS * least, value).otherwise(last))
        return _let(middle, lambda m: m + SPREADS * F.greatest(m - values[LOWER_QUARTILE], F.lit(least)))

    return _let(F.array(*[F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in LOWER_HALF]), from_lowest)


def thresholds(shares: DataFrame) -> DataFrame:
    """``lang, source`` and the limit of each measure, from the narrowest group that is large enough."""
    by_source = checkpointed(shares.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES], F.count("*").alias("size")))

    def merged(groups: DataFrame, prefix: str) -> DataFrame:
        return groups.agg(*[F.kll_merge_agg_double(m).alias(f"{prefix}_{m}") for m in MEASURES],
                          F.sum("size").alias(f"{prefix}_size"))

    groups = by_source.join(merged(by_source.groupBy("lang"), "lang"), "lang")
    whole = merged(by_source.groupBy(), "all").first()
    limits = []
    for measure, least in MEASURES.items():
        sketch = (F.when(F.col("size") >= MIN_GROUP, F.col(measure))
                  .when(F.col("lang_size") >= MIN_GROUP, F.col(f"lang_{measure}")).otherwise(F.lit(whole[f"all_{measure}"])))
        limits.append(_limit(sketch, least).alias(f"max_{measure}"))
    return groups.select("lang", "source", *limits)


def judged(documents: DataFrame) -> DataFrame:
    """Every document's counts, the fixed minimum rules it fails, and whether it stays."""
    shares = _shares(checkpointed(measured(documents)))
    within = F.lit(True)
    for measure in MEASURES:
        within &= F.col(measure) <= F.col(f"max_{measure}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (shares.join(thresholds(shares), ["lang", "source"])
            .withColumn("base_failed", failed).withColumn("kept", ~failed & within))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document under limits of its own language and source."""
    return judged(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


__all__ = ["judged", "measured", "rule_verdicts", "thresholds"]
