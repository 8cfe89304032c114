"""Text lines, rotated log files and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (``value``)."""
    return spark.read.text(path)


def read_log_files(spark: SparkSession, path: str, streaming: bool = False,
                   pattern: str | None = None) -> DataFrame:
    """Finished log files as ``path, line_no, value``, one row per line.

    Each file is read whole and split on newlines, so line numbers are exact
    and one file's lines stay together in order.  As a stream, every new
    file in the folder is picked up once; the query's checkpoint lists the
    files already read, so a restart never publishes a file twice.  Files
    must be complete when they appear (rotate, then move into the folder).
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path).select(F.input_file_name().alias("path"), "value")
    # A final newline ends the last line; it does not start an empty one.
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = files.select("path", F.posexplode(F.split(body, "\n")).alias("_i", "value"))
    return lines.select("path", (F.col("_i") + 1).cast("int").alias("line_no"), "value")


def read_csv(spark: SparkSession, path: str, schema: str, streaming: bool = False) -> DataFrame:
    """CSV with a header, quoted fields, and white space allowed before a field.

    Spaces before a field or at the start of its text are ignored, so padded
    numbers parse; other text is kept as written, line breaks in quotes
    included. An empty field is null, a quoted empty one is empty text.
    A file is read by one task, since a quoted line break may stand anywhere.
    """
    reader = spark.readStream if streaming else spark.read
    rows = (reader.schema(schema).option("header", "true").option("ignoreLeadingWhiteSpace", "true")
                  .option("ignoreTrailingWhiteSpace", "false").option("quote", '"').option("escape", '"')
                  .option("multiLine", "true").option("lineSep", "\n").option("maxCharsPerColumn", "-1")
                  .option("nullValue", "\0")  # what unquoted empty fields read as; by default quoted ones would be null too
                  .option("mode", "PERMISSIVE").csv(path))
    return rows.select(*[F.ltrim(f.name).alias(f.name) if f.dataType.typeName() == "string" else f.name
                         for f in rows.schema])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header line and a space after every comma.

    Fields holding a comma, a quote or a line break, and those that are empty
    or start with white space, are quoted (quotes doubled); null is an empty field.
    """
    def field(c: str):
        text = F.col(c).cast("string")
        needs_quotes = text.rlike(r'[,"\r\n]|^[\x00-\x20]|^$')
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))

    header = ", ".join(df.columns)
    lines = df.select(F.concat_ws(", ", *[field(c) for c in df.columns]).alias("value"))
    # Every file starts with the header: sort a header row first in each partition.
    with_header = lines.mapInPandas(_prepend(header), "value STRING")
    with_header.write.mode("overwrite").text(path)


def _prepend(header: str):
    import pandas as pd

    def fn(batches):
        first = True
        for b in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield b
        if first:
            return
    return fn


__all__ = ["read_lines", "read_log_files", "read_csv", "write_csv"]
