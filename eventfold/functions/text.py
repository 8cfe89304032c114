"""Text and label expressions used by the transit and risk jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 text: alphabet, at most two padding characters.
_BASE64 = "^[A-Za-z0-9+/]*={0,2}$"


def utf8_text(c: Column) -> Column:
    """Bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(c.cast("string"))


def base64_bytes(c: Column) -> Column:
    """Strictly decode base64 text: null for other characters or a bad length."""
    valid = c.rlike(_BASE64) & (F.length(c) % 4 == 0)
    return F.when(valid, F.try_to_binary(c, F.lit("base64")))


def base64_text(c: Column) -> Column:
    """Base64 text to UTF-8 text; null if either step is invalid."""
    return utf8_text(base64_bytes(c))


def birth_year(c: Column) -> Column:
    """The text before the first hyphen, or all of it; not checked to be a year."""
    return F.substring_index(c, "-", 1)


def slug(c: Column) -> Column:
    """A topic-safe name: lower case, '/' -> '_and_', space and '-' -> '_', no apostrophes."""
    s = F.lower(c)
    s = F.replace(s, F.lit("/"), F.lit("_and_"))
    s = F.translate(s, " -", "__")
    return F.replace(s, F.lit("'"), F.lit(""))


def humanize(c: Column) -> Column:
    """Underscores to spaces, then each word capitalised (partly_cloudy -> Partly Cloudy)."""
    return F.initcap(F.replace(c, F.lit("_"), F.lit(" ")))


def map_codes(c: Column, mapping: dict, default=None) -> Column:
    """Look ``c`` up in a small constant mapping; ``default`` when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return found if default is None else F.coalesce(found, F.lit(default))


def first_flag(flags: list[tuple[str, Column]], otherwise: str | None = None) -> Column:
    """Label of the first true flag in the given order, else ``otherwise``."""
    expr = None
    for label, flag in flags:
        expr = F.when(flag, F.lit(label)) if expr is None else expr.when(flag, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def format_id(prefix: Column, n: Column) -> Column:
    """Upper-case initial of ``prefix``, ``L`` and ``n`` padded to three digits (BL007)."""
    return F.format_string("%sL%03d", F.upper(F.substring(prefix, 1, 1)), n.cast("int"))


__all__ = ["utf8_text", "base64_bytes", "base64_text", "birth_year", "slug", "humanize", "map_codes",
           "first_flag", "format_id"]
