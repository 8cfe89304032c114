"""Customer risk: a key-value store's change feed joined to risk scores.

The change feed carries customer records (and step tests) as base64 JSON
members of sorted-set writes; the score topic carries JSON risk scores.
The DataFrame functions (``decode_*``, ``join_*``) accept batch or
streaming inputs; the functions taking ``(spark, base_dir)`` run a job
over the ``change_log`` and ``score_log`` tables of a dataset folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.functions import json as J
from eventfold.functions.text import birth_year, utf8_text
from eventfold.functions.time import FIRST_MILLI, LAST_MILLI, instant, parse_instant
from eventfold.operators.joins import events_before, join_streams
from eventfold.operators.keyed import latest_by_key, median_by
from eventfold.operators.payloads import change_members, first_member
from eventfold.operators.sequences import with_next, with_previous
from eventfold.schemas import CUSTOMER, LOG_ORDER, RECORD_ID
from eventfold.session import scratch_folder
from eventfold.sources.logs import drop_copies
from eventfold.sources.tables import log
from eventfold.streaming.sinks import current_snapshot, replace_snapshot

# What makes up a customer's profile; a change of any starts a new version.
PROFILE = ["customerName", "phone", "birthDay"]
# A customer's tests that only set the baseline; every later one is due a score.
BASELINE_TESTS = 3


# ------------------------------------------------------------ decoding

def decode_birth_years(changes: DataFrame) -> DataFrame:
    """``email, birthYear`` per customer change record (first member only)."""
    return drop_copies(read_birth_years(changes).drop("timestamp")).select("email", "birthYear")


def read_birth_years(changes: DataFrame) -> DataFrame:
    """Customer change records with a birth year and their envelope position, copies included."""
    m = first_member(changes, CUSTOMER)
    return (m.where(F.col("member.email").isNotNull() & F.col("member.birthDay").isNotNull())
             .select(*LOG_ORDER, F.col("member.email").alias("email"),
                     birth_year(F.col("member.birthDay")).alias("birthYear")))


def decode_scores(scores: DataFrame, with_time: bool = False) -> DataFrame:
    """``customer, score`` per score record; undecodable values give nulls."""
    cols = ["customer", "score"] + (["riskDate", "timestamp", "partition", "offset"] if with_time else [])
    return drop_copies(read_scores(scores)).select(*cols)


def read_scores(scores: DataFrame) -> DataFrame:
    """Score records with their envelope position, copies included."""
    v = F.col("_v")
    return scores.withColumn("_v", J.variant(J.text(F.col("value")))).select(
        *LOG_ORDER, J.string_field(v, "customer").alias("customer"), J.number_field(v, "score").alias("score"),
        J.string_field(v, "riskDate").alias("riskDate"))


def decode_profiles(changes: DataFrame) -> DataFrame:
    """Customer members with a non-null email, with their envelope position."""
    m = first_member(changes, CUSTOMER)
    rows = (m.where(F.col("member.email").isNotNull())
             .select(*LOG_ORDER, F.col("member.email").alias("email"),
                     F.col("member.customerName").alias("customerName"),
                     F.col("member.phone").alias("phone"), F.col("member.birthDay").alias("birthDay")))
    return drop_copies(rows)


# ------------------------------------------------------------ joins

def join_birth_years(birth_years: DataFrame, scores: DataFrame) -> DataFrame:
    """Every score joined to every birth-year row of the same email (exact text)."""
    right = scores.where(F.col("customer").isNotNull())
    return join_streams(birth_years, right, "email", "customer").select("email", "birthYear", "customer", "score")


def join_birth_years_within(changes: DataFrame, scores: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """The birth-year join restricted to envelope timestamps at most ``span_seconds`` apart.

    Both sides carry a coarse time bucket; each score is offered to its own
    and the neighbouring buckets, so the equi-join key includes time and a
    busy customer's rows are spread over many partitions.
    """
    left = drop_copies(read_birth_years(changes))
    right = decode_scores(scores, with_time=True).where(F.col("customer").isNotNull())
    width = span_seconds
    lb = F.floor(F.unix_micros("timestamp") / F.lit(width * 1_000_000))
    left = left.select("email", "birthYear", F.col("timestamp").alias("lt"), lb.alias("_b"))
    right = right.select("customer", "score", F.col("timestamp").alias("rt"),
                         F.explode(F.array(*[lb + d for d in (-1, 0, 1)])).alias("_b"))
    cond = ((F.col("email") == F.col("customer")) & (left["_b"] == right["_b"])
            & (F.abs(F.unix_micros("lt") - F.unix_micros("rt")) <= F.lit(width * 1_000_000)))
    return left.join(right, cond, "inner").select("email", "birthYear", "customer", "score")


def latest_profiles(changes: DataFrame) -> DataFrame:
    """Upsert table of the newest profile per email."""
    p = decode_profiles(changes)
    latest = latest_by_key(p, ["email"], LOG_ORDER, ["customerName", "phone", "birthDay", "timestamp"])
    return latest.select("email", "customerName", "phone", "birthDay", F.col("timestamp").alias("updated_at"))


def join_current_profile(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each score once, enriched with its customer's newest profile that has a birth day."""
    right = profiles.where(F.col("birthDay").isNotNull()).select(
        "email", birth_year(F.col("birthDay")).alias("birthYear"))
    left = scores.where(F.col("customer").isNotNull())
    return left.join(right, left["customer"] == right["email"], "inner").select(
        "email", "birthYear", "customer", "score")


def profile_versions(profiles: DataFrame) -> DataFrame:
    """One row per version of a customer's profile, with the record that started it.

    ``valid_to`` is the start of the next version, and ``seen_to`` the time of the customer's
    newest record.
    """
    prev = with_previous(profiles, ["email"], LOG_ORDER, [*PROFILE, "timestamp"], prefix="_p_")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col("_p_" + c)) for c in PROFILE])
    starts = prev.where(F.col("_p_timestamp").isNull() | ~same).select("email", *PROFILE, *LOG_ORDER)
    versions = with_next(starts, ["email"], LOG_ORDER, ["timestamp"], prefix="_n_")
    newest = profiles.groupBy("email").agg(F.max("timestamp").alias("seen_to"))
    return versions.join(newest, "email").withColumnsRenamed({"timestamp": "valid_from", "_n_timestamp": "valid_to"})


def profile_history_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges customer changes into the history under ``path``.

    A changed profile closes its customer's current version and adds the next. The decoded
    changes are kept as well. They are read again only for customers of whom a record came
    late or twice; their history is then built anew. So the result does not depend on how the
    feed was delivered, and a repeated batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, records, versions = batch.sparkSession, storage.join(path, "records"), storage.join(path, "versions")
        added = storage.join(records, f"batch_id={batch_id}")
        decode_profiles(batch).write.mode("overwrite").parquet(added)
        new, known = spark.read.parquet(added), current_snapshot(spark, versions)
        if known is None:
            return replace_snapshot(spark, profile_versions(new), versions)
        if new.isEmpty():
            return None
        first = new.groupBy("email").agg(F.min("timestamp").alias("first"))
        late = known.join(first, "email").where("first <= seen_to").select("email").distinct()
        rows = known.withColumnRenamed("valid_from", "timestamp").join(first, "email", "left_semi").select(*new.columns).unionByName(new)
        if not late.isEmpty():
            again = drop_copies(spark.read.parquet(records).join(late, "email", "left_semi")).select(*new.columns)
            rows = rows.join(late, "email", "left_anti").unionByName(again)
        others = known.join(first, "email", "left_anti")
        return replace_snapshot(spark, others.unionByName(profile_versions(rows)), versions)
    return write


def profile_history(spark: SparkSession, path: str) -> DataFrame:
    """The history stored by :func:`profile_history_writer`."""
    return current_snapshot(spark, storage.join(path, "versions")).select(
        "email", *PROFILE, "valid_from", "valid_to", "partition", "offset")


# ------------------------------------------------------------ members and validation

def all_members(changes: DataFrame) -> DataFrame:
    """Every member of every change event, any entity."""
    rows = change_members(changes.select(*RECORD_ID, "value"))
    # Copies of a record repeat all of its members: one row per record and position.
    return rows.dropDuplicates([*RECORD_ID, "position"]).select(
        "partition", "offset", "entity", "position", "member_score", "element_json")


def valid_tests(members: DataFrame) -> DataFrame:
    """Step tests with a customer, a test time and a number of steps; other times are null unless whole numbers."""
    v = F.col("_v")
    t = members.where(F.col("entity") == "StepTest").withColumn("_v", J.variant(F.col("element_json"))).where(J.is_object(v))
    is_int = lambda name: J.field_type(v, name).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    whole = lambda name: F.when(is_int(name), F.try_variant_get("_v", f"$.{name}", "bigint")).alias(name)
    t = t.where((J.field_type(v, "customer") == "STRING") & is_int("testTime") & is_int("totalSteps"))
    tests = t.select(J.string_field(v, "customer").alias("customer"), *map(whole, ("testTime", "totalSteps", "startTime", "stopTime")))
    return tests.where(F.col("customer").isNotNull())


def step_tests(members: DataFrame) -> DataFrame:
    """Per customer: count, mean, min and max test time and the last start time."""
    return (valid_tests(members).groupBy("customer")
            .agg(F.count(F.lit(1)).alias("tests"),
                 F.avg("testTime").alias("avg_test_ms"),
                 F.min("testTime").alias("min_test_ms"),
                 F.max("testTime").alias("max_test_ms"),
                 instant(F.max("startTime")).alias("last_test_at")))


def audit_scores(tests: DataFrame, scores: DataFrame, least_steps: int = 30) -> DataFrame:
    """Per customer, the tests that lack a score and the scores that came before any was due.

    A score belongs to the last test that had ended by its date. So the number of tests up to
    that date tells which one it is for, and a customer's tests need no sorting.
    """
    ended = tests.where((F.col("totalSteps") >= least_steps) & F.col("stopTime").isNotNull()).select(
        "customer", F.timestamp_millis(F.greatest(F.least("stopTime", F.lit(LAST_MILLI)), F.lit(FIRST_MILLI))).alias("at"))
    # A test that ends at the very date of a score counts: look just after it.
    points = scores.select("customer", (F.col("scored_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("at"))
    per_test = events_before(points, ended, "at", ["customer"], "test").groupBy("customer", "test").agg(F.count(F.lit(1)).alias("n"))
    due = F.col("test") > BASELINE_TESTS
    placed = per_test.groupBy("customer").agg(F.sum("n").alias("scores"), F.count_if(due).alias("scored"),
                                              F.sum(F.when(due, 0).otherwise(F.col("n"))).alias("early"))
    counted = ended.groupBy("customer").agg(F.count(F.lit(1)).alias("tests"))
    both = counted.join(placed, "customer", "full").na.fill(0)
    both = both.withColumn("due", F.greatest(F.col("tests") - BASELINE_TESTS, F.lit(0)))
    return both.select("customer", "tests", "scores", "due", (F.col("due") - F.col("scored")).alias("missing"), "early")


def validate_scores(scores: DataFrame) -> DataFrame:
    """Strictly check score records, keeping every record once.

    Rejected: null value, invalid UTF-8, not one complete JSON object,
    ``customer`` not a JSON string or ``score`` not a JSON number (absent
    fields are fine).  Accepted rows carry the decoded fields, rejected rows
    their raw text.
    """
    text = utf8_text(F.col("value"))
    df = scores.select("partition", "offset", "topic", "value", text.alias("_t"))
    df = df.withColumn("_v", J.variant(F.col("_t")))
    ctype = J.field_type(F.col("_v"), "customer")
    stype = J.field_type(F.col("_v"), "score")
    ok = (F.col("_t").isNotNull() & J.is_object(F.col("_v"))
          & (ctype.isNull() | (ctype == "STRING") | (ctype == "VOID"))
          & (stype.isNull() | J.is_number_type(stype) | (stype == "VOID")))
    df = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    out = df.select(
        *RECORD_ID,
        F.when(F.col("_ok"), F.try_variant_get("_v", "$.customer", "string")).alias("customer"),
        F.when(F.col("_ok"), F.try_variant_get("_v", "$.score", "double")).alias("score"),
        F.when(F.col("_ok"), F.try_variant_get("_v", "$.riskDate", "string")).alias("riskDate"),
        (~F.col("_ok")).alias("rejected"),
        F.when(~F.col("_ok"), F.col("value").cast("string")).alias("raw"),
    )
    return drop_copies(out).drop("topic")


# ------------------------------------------------------------ population

def known_scores(scores: DataFrame) -> DataFrame:
    """Distinct score records with a customer and a score."""
    return drop_copies(read_scores(scores)).where(F.col("customer").isNotNull() & F.col("score").isNotNull())


def scores_by_birth_year(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers and their newest scores per birth year; each customer counts once."""
    newest = latest_by_key(scores, ["customer"], LOG_ORDER, ["score"])
    born = profiles.where(F.col("birthDay").isNotNull()).select(
        F.col("email").alias("customer"), birth_year(F.col("birthDay")).alias("birthYear"))
    people = newest.join(born, "customer")
    ranges = people.groupBy("birthYear").agg(F.count(F.lit(1)).alias("customers"), F.min("score").alias("min_score"),
                                             F.max("score").alias("max_score"))
    return ranges.join(median_by(people, ["birthYear"], "score", "median_score"), "birthYear").select(
        "birthYear", "customers", "min_score", "median_score", "max_score")


def dated_scores(scores: DataFrame) -> DataFrame:
    """Scores whose own date is a valid instant, as ``scored_at``."""
    return scores.withColumn("scored_at", parse_instant(F.col("riskDate"))).where("scored_at IS NOT NULL")


def score_changes(scores: DataFrame, days: int = 30) -> DataFrame:
    """Each customer's newest score against the one that stood ``days`` before it, by the scores' own dates."""
    dated = dated_scores(scores)
    order = ["scored_at", *RECORD_ID]
    newest = latest_by_key(dated, ["customer"], order, ["score", "scored_at"])
    limit = newest.select("customer", (F.col("scored_at") - F.expr(f"INTERVAL {24 * days} HOURS")).alias("_limit"))
    before = dated.join(limit, "customer").where(F.col("scored_at") <= F.col("_limit"))
    earlier = latest_by_key(before, ["customer"], order, ["score", "scored_at"]).select(
        "customer", F.col("score").alias("earlier_score"), F.col("scored_at").alias("earlier_at"))
    return newest.join(earlier, "customer", "left").withColumn("change", F.col("score") - F.col("earlier_score"))


# ------------------------------------------------------------ jobs over a dataset folder

def risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current risk of all customers by birth year."""
    return scores_by_birth_year(known_scores(log(spark, base_dir, "score_log")), latest_customer_profile(spark, base_dir))


def customer_risk_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each customer's risk has moved within 30 days."""
    return score_changes(known_scores(log(spark, base_dir, "score_log")))


def customer_birth_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email and birth year per customer change record."""
    return decode_birth_years(log(spark, base_dir, "change_log"))


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and score per risk-score record."""
    return decode_scores(log(spark, base_dir, "score_log"))


def risk_with_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every risk score joined to the birth year of the customer with that email."""
    return join_birth_years(customer_birth_years(spark, base_dir), risk_scores(spark, base_dir))


def risk_join_within_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The birth-year join with change and score at most one hour apart."""
    return join_birth_years_within(log(spark, base_dir, "change_log"), log(spark, base_dir, "score_log"))


def latest_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest profile of every customer."""
    return latest_profiles(log(spark, base_dir, "change_log"))


def risk_with_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score once with its customer's newest profile."""
    return join_current_profile(risk_scores(spark, base_dir), latest_customer_profile(spark, base_dir))


def customer_profile_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Versioned customer profiles with validity intervals, merged into a stored table."""
    path = path or scratch_folder(spark, "profile_history")
    profile_history_writer(path)(log(spark, base_dir, "change_log"), 0)
    return profile_history(spark, path)


def risk_score_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the balance tests that lack a score and the scores that came too early."""
    tests = valid_tests(change_feed_all_members(spark, base_dir))
    return audit_scores(tests, dated_scores(known_scores(log(spark, base_dir, "score_log"))))


def change_feed_all_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member of every change event."""
    return all_members(log(spark, base_dir, "change_log"))


def step_test_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step tests per customer."""
    return step_tests(change_feed_all_members(spark, base_dir))


def score_malformed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score records with a rejected flag; rejected ones keep their raw text."""
    return validate_scores(log(spark, base_dir, "score_log")).select(
        "partition", "offset", "customer", "score", "riskDate", "rejected", "raw")


def daily_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores per customer and UTC day of their own riskDate."""
    s = decode_scores(log(spark, base_dir, "score_log"), with_time=True)
    ts = parse_instant(F.col("riskDate"))
    kept = s.where(F.col("customer").isNotNull() & F.col("score").isNotNull()).withColumn("_ts", ts) \
            .where(F.col("_ts").isNotNull())
    return (kept.groupBy("customer", F.to_date("_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_scores"), F.min("score").alias("min_score"),
                     F.max("score").alias("max_score"), F.avg("score").alias("avg_score")))


def score_percentiles_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of scores per day."""
    s = decode_scores(log(spark, base_dir, "score_log"), with_time=True).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10000)
    return (s.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                     F.col("_q")[2].alias("p99")))


def distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct scored customers per day (HyperLogLog++, 1% standard error)."""
    s = decode_scores(log(spark, base_dir, "score_log"), with_time=True).where(F.col("customer").isNotNull())
    return s.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("customer", 0.01).alias("customers"))


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

# Email and birth year of the first member of every distinct change record.
BIRTH_YEARS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM change_log),
m AS (SELECT try(decode(try(from_base64(
        try(json_extract_string(try(decode(value)), '$.zSetEntries[0].element')))))) AS j FROM r)
SELECT try(json_extract_string(j, '$.email')) AS email,
       split_part(try(json_extract_string(j, '$.birthDay')), '-', 1) AS "birthYear"
FROM m
WHERE try(json_extract_string(j, '$.email')) IS NOT NULL
  AND try(json_extract_string(j, '$.birthDay')) IS NOT NULL
"""

# Customer and numeric score of every distinct score record.
SCORES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM score_log),
t AS (SELECT try(decode(value)) AS v FROM r)
SELECT try(json_extract_string(v, '$.customer')) AS customer,
       CASE WHEN try(json_type(v, '$.score')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN try(CAST(json_extract(v, '$.score') AS DOUBLE)) END AS score
FROM t
"""

# Every score joined to every birth-year row with the same email.
RISK_WITH_BIRTH_YEAR_SQL = f"""
WITH b AS ({BIRTH_YEARS_SQL}), s AS ({SCORES_SQL})
SELECT b.email, b."birthYear", s.customer, s.score
FROM b JOIN s ON b.email = s.customer
"""

# Newest profile per email among change records whose first member has an email.
LATEST_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_log),
d AS (SELECT topic, "partition", "offset", "timestamp", try(decode(try(from_base64(
        try(json_extract_string(try(decode(value)), '$.zSetEntries[0].element')))))) AS j FROM r),
p AS (SELECT *, try(json_extract_string(j, '$.email')) AS email FROM d)
SELECT email, try(json_extract_string(j, '$.customerName')) AS "customerName",
       try(json_extract_string(j, '$.phone')) AS phone, try(json_extract_string(j, '$.birthDay')) AS "birthDay",
       timezone('UTC', "timestamp") AS updated_at
FROM p WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, topic DESC, "partition" DESC,
                                                      "offset" DESC) = 1
"""

# Each score once with the birth year of its customer's newest profile.
RISK_WITH_CURRENT_PROFILE_SQL = f"""
WITH p AS ({LATEST_PROFILE_SQL}), s AS ({SCORES_SQL})
SELECT p.email, split_part(p."birthDay", '-', 1) AS "birthYear", s.customer, s.score
FROM s JOIN p ON s.customer = p.email
WHERE p."birthDay" IS NOT NULL
"""

# Every member of every distinct change record.
ALL_MEMBERS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS v FROM change_log),
a AS (SELECT "partition", "offset", v, try(json_array_length(v, '$.zSetEntries')) AS n FROM r),
e AS (SELECT "partition", "offset", v, unnest(range(CAST(n AS BIGINT))) AS pos FROM a WHERE n > 0)
SELECT "partition", "offset",
       try(decode(try(from_base64(try(json_extract_string(v, '$.key')))))) AS entity,
       CAST(pos AS INTEGER) AS position,
       try(CAST(json_extract(v, '$.zSetEntries[' || pos || '].score') AS DOUBLE)) AS member_score,
       try(decode(try(from_base64(try(json_extract_string(v, '$.zSetEntries[' || pos || '].element')))))) AS element_json
FROM e
"""

# Distinct score records with a customer and a score, and the instant in their riskDate.
KNOWN_SCORES_SQL = """
SELECT topic, "partition", "offset", "timestamp", try(json_extract_string(v, '$.customer')) AS customer,
       try(CAST(json_extract(v, '$.score') AS DOUBLE)) AS score, try(json_extract_string(v, '$.riskDate')) AS "riskDate"
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS v FROM score_log)
WHERE try(json_type(v)) = 'OBJECT' AND try(json_type(v, '$.customer')) = 'VARCHAR'
  AND try(json_type(v, '$.score')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
"""

# Customers and their newest scores per birth year.
RISK_BY_BIRTH_YEAR_SQL = f"""
WITH s AS (SELECT customer, score FROM ({KNOWN_SCORES_SQL})
           QUALIFY row_number() OVER (PARTITION BY customer ORDER BY "timestamp" DESC, topic DESC, "partition" DESC,
                                                                     "offset" DESC) = 1)
SELECT split_part(p."birthDay", '-', 1) AS "birthYear", count(*) AS customers, min(score) AS min_score,
       median(score) AS median_score, max(score) AS max_score
FROM s JOIN ({LATEST_PROFILE_SQL}) p ON p.email = s.customer WHERE p."birthDay" IS NOT NULL GROUP BY 1
"""

# Each customer's newest score and the last one at least 30 days older.
CUSTOMER_RISK_CHANGE_SQL = f"""
WITH s AS (SELECT *, TRY_CAST("riskDate" AS TIMESTAMPTZ) AS scored FROM ({KNOWN_SCORES_SQL})),
n AS (SELECT customer, score, scored FROM s WHERE scored IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer ORDER BY scored DESC, topic DESC, "partition" DESC, "offset" DESC) = 1),
m AS (SELECT n.customer, n.score, n.scored, s.score AS earlier_score, s.scored AS earlier_at
      FROM n LEFT JOIN s ON s.customer = n.customer AND s.scored <= n.scored - INTERVAL 720 HOURS
      QUALIFY row_number() OVER (PARTITION BY n.customer ORDER BY s.scored DESC NULLS LAST, s.topic DESC, s."partition" DESC,
                                                                  s."offset" DESC) = 1)
SELECT customer, score, timezone('UTC', scored) AS scored_at, earlier_score, timezone('UTC', earlier_at) AS earlier_at,
       score - earlier_score AS change
FROM m
"""
