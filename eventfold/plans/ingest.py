"""Ingest of relational tables, CSV files and server logs, and loads into constrained tables."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold import storage
from eventfold.operators.keyed import count_containing
from eventfold.session import scratch_folder
from eventfold.sources.files import read_csv, write_csv
from eventfold.sources.tables import table

PURCHASE_CSV_SCHEMA = "id BIGINT, username STRING, currency STRING, amount INT"
LOG_TOPIC = "server.logs"

# Constraints of the relational stops table: not-null columns and maximum
# lengths in characters.
STOPS_NOT_NULL = ["direction_id", "stop_name", "station_name", "station_descriptive_name", "station_id",
                  "red", "blue", "green"]
STOPS_MAX_LENGTH = {"direction_id": 1, "stop_name": 70, "station_name": 70, "station_descriptive_name": 200}


# ------------------------------------------------------------ purchases table

def trimmed(column: str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def clean_totals(rows: DataFrame) -> DataFrame:
    """Purchases and total amount per trimmed username and upper-cased currency."""
    cleaned = rows.select(trimmed("username").alias("username"), F.upper(trimmed("currency")).alias("currency"),
                          "amount")
    return cleaned.groupBy("username", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("bigint").alias("total_amount"))


def increment(rows: DataFrame, id_col: str, after: int | None, upto: int | None) -> DataFrame:
    """Rows with ``after < id <= upto`` (either bound may be open)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(id_col) > F.lit(after))
    if upto is not None:
        cond = cond & (F.col(id_col) <= F.lit(upto))
    return rows.where(cond)


def read_jdbc_increment(spark: SparkSession, url: str, table_name: str, id_col: str, after: int, upto: int,
                        partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``after < id <= upto`` from a relational table in parallel id ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_name)
              .option("partitionColumn", id_col).option("lowerBound", after + 1).option("upperBound", upto + 1)
              .option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where((F.col(id_col) > after) & (F.col(id_col) <= upto))


def publish_increment(rows: DataFrame, topic_prefix: str, table_name: str) -> DataFrame:
    """Rows of one poll with the topic they are published to (prefix + table)."""
    return rows.withColumn("topic", F.lit(topic_prefix + table_name))


def poll(spark: SparkSession, source: DataFrame, out_path: str, table_name: str, id_col: str = "id",
         topic_prefix: str = "db.") -> int:
    """One incremental poll: publish rows above the committed mark up to a fixed upper id.

    The mark is the largest id in the committed output, so it is kept with
    the output itself; a restarted poll resumes from it without repeats.  A
    poll that was cut off has no success marker: it does not count, and its
    rows are published again.  Read the output with :func:`published`, which
    leaves such remains out.
    Rows that commit later with an id at or below the mark are never read.
    An empty poll writes nothing.  Returns the number of rows published.
    """
    done = published(spark, out_path)
    mark = done.agg(F.max(id_col)).first()[0] if done is not None else None
    upto = source.agg(F.max(id_col)).first()[0]
    if upto is None or (mark is not None and upto <= mark):
        return 0
    rows = publish_increment(increment(source, id_col, mark, upto), topic_prefix, table_name)
    batch = f"poll={upto}"
    value = F.to_json(F.struct(*[c for c in rows.columns if c != "topic"]))
    rows.select("*", value.alias("value")).write.mode("overwrite").parquet(storage.join(out_path, batch))
    return spark.read.parquet(storage.join(out_path, batch)).count()


def published(spark: SparkSession, out_path: str) -> DataFrame | None:
    """Rows of all complete polls under ``out_path``, or None before the first."""
    polls = [storage.join(out_path, n) for n in storage.list_names(spark, out_path) if n.startswith("poll=")]
    done = [p for p in polls if storage.exists(spark, storage.join(p, "_SUCCESS"))]
    return spark.read.option("basePath", out_path).parquet(*done) if done else None


def purchase_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_totals(table(spark, base_dir, "purchase_rows"))


def purchase_table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A complete incremental ingest: every row once, on topic db.purchase_rows."""
    rows = table(spark, base_dir, "purchase_rows")
    upto = rows.agg(F.max("id")).first()[0]
    return publish_increment(increment(rows, "id", None, upto), "db.", "purchase_rows").select(
        "id", "username", "currency", "amount", "topic")


# ------------------------------------------------------------ constrained load

def check_constraints(rows: DataFrame, key: str, not_null: list[str], max_length: dict[str, int]) -> DataFrame:
    """Each row with the first rule it breaks: duplicate_key, null_column or too_long (else null).

    Every row sharing a repeated key is rejected.  The duplicate test is a
    count per key, which is an aggregation with a map-side combine.
    """
    dup_counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    r = rows.join(dup_counts, key, "left")
    nulls = None
    for c in [key, *not_null]:
        cond = F.col(c).isNull()
        nulls = cond if nulls is None else nulls | cond
    too_long = None
    for c, n in max_length.items():
        cond = F.char_length(F.col(c)) > n
        too_long = cond if too_long is None else too_long | cond
    reason = (F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.lit("duplicate_key"))
               .when(nulls, F.lit("null_column"))
               .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long")))
    return r.withColumn("reason", reason).drop("_n")


def load_checked(checked: DataFrame, writer_path: str, quarantine_path: str) -> None:
    """Write passing rows to the target and rejected rows with their reason to a quarantine table."""
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(writer_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def load_jdbc(checked: DataFrame, url: str, table_name: str, properties: dict | None = None) -> None:
    """Append passing rows to a relational table; each task commits its partition in one transaction."""
    (checked.where(F.col("reason").isNull()).drop("reason").write.format("jdbc")
            .option("url", url).option("dbtable", table_name).options(**(properties or {}))
            .mode("append").save())


def stops_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = check_constraints(table(spark, base_dir, "stops"), "stop_id", STOPS_NOT_NULL, STOPS_MAX_LENGTH)
    return checked.select("stop_id", "reason")


# ------------------------------------------------------------ files and logs

def log_records(lines: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """One text record per log line, empty lines included, keyless."""
    return lines.select("path", "line_no", F.lit(topic).alias("topic"), "value")


def log_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_records(table(spark, base_dir, "log_lines"))


def line_letter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    # The letters counted, in report order.
    letters = ["a", "b", "d", "s"]
    return count_containing(table(spark, base_dir, "log_lines"), "value", letters)


def lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """Lines whose text contains ``needle`` literally (case-sensitive)."""
    return lines.where(F.col("value").contains(needle)).select("path", "line_no", "value")


def log_lines_containing(spark: SparkSession, base_dir: str, needle: str = "ERROR") -> DataFrame:
    return lines_containing(table(spark, base_dir, "log_lines"), needle)


def purchase_csv_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the purchases as CSV files with a header and ', ' separators, then read them back typed."""
    path = folder or scratch_folder(spark, "csv")
    write_csv(table(spark, base_dir, "purchase_rows"), path)
    return read_csv(spark, path, PURCHASE_CSV_SCHEMA)


# ------------------------------------------------------------ DuckDB SQL stating the same results over the raw tables

# Purchases and totals per cleaned username and currency.
PURCHASE_TOTALS_SQL = """
SELECT trim(username, E' \\t\\n\\x0B\\f\\r') AS username, upper(trim(currency, E' \\t\\n\\x0B\\f\\r')) AS currency,
       count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS total_amount
FROM purchase_rows GROUP BY 1, 2
"""

# Every purchase row once, on the table-named topic.
PURCHASE_TABLE_INGEST_SQL = """
SELECT id, username, currency, amount, 'db.purchase_rows' AS topic FROM purchase_rows
"""

# Rows read back from the CSV files: leading spaces of text fields are gone.
PURCHASE_CSV_SQL = """
SELECT id, ltrim(username, ' ') AS username, ltrim(currency, ' ') AS currency, amount FROM purchase_rows
"""

# Rule each stop breaks, if any.
STOPS_TABLE_LOAD_SQL = """
WITH d AS (SELECT *, count(*) OVER (PARTITION BY stop_id) AS n FROM stops)
SELECT stop_id,
       CASE WHEN stop_id IS NOT NULL AND n > 1 THEN 'duplicate_key'
            WHEN stop_id IS NULL OR direction_id IS NULL OR stop_name IS NULL OR station_name IS NULL
                 OR station_descriptive_name IS NULL OR station_id IS NULL OR red IS NULL OR blue IS NULL
                 OR green IS NULL THEN 'null_column'
            WHEN length(direction_id) > 1 OR length(stop_name) > 70 OR length(station_name) > 70
                 OR length(station_descriptive_name) > 200 THEN 'too_long' END AS reason
FROM d
"""

# One record per log line.
LOG_FILE_INGEST_SQL = "SELECT path, line_no, 'server.logs' AS topic, value FROM log_lines"

# Lines containing each letter.
LINE_LETTER_COUNTS_SQL = """
SELECT l.letter, count(*) FILTER (WHERE contains(g.value, l.letter)) AS lines
FROM (VALUES ('a'), ('b'), ('d'), ('s')) AS l(letter), log_lines AS g GROUP BY l.letter
"""

# Lines containing ERROR.
LOG_LINES_CONTAINING_SQL = "SELECT path, line_no, value FROM log_lines WHERE contains(value, 'ERROR')"
