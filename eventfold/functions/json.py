"""JSON payload expressions.

Two readers exist on purpose:

* :func:`parse` uses ``from_json`` with a declared struct: unknown fields
  are dropped, a missing field or one of the wrong type is null while the
  other fields survive.  This is the default reading of a topic.
* :func:`variant` / :func:`field` parse into a ``VARIANT`` and expose the
  JSON type of each field, for jobs that must reject a quoted number or
  tell an absent key from a null one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.functions.text import utf8_text

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def parse(value: Column, schema: str) -> Column:
    """``from_json`` of UTF-8 bytes against a DDL schema (null if not UTF-8)."""
    return F.from_json(utf8_text(value), schema)


def parse_text(text_col: Column, schema: str) -> Column:
    """``from_json`` of JSON text against a DDL schema."""
    return F.from_json(text_col, schema)


def text(value: Column) -> Column:
    """UTF-8 bytes as text, null if invalid."""
    return utf8_text(value)


def variant(text_col: Column) -> Column:
    """Parse JSON text into a VARIANT; null if it is not exactly one JSON value.

    The parser ignores what follows a value.  So the text is read as the first
    element of an array whose second is a digest of that text: if the text ended
    the value or the array early, something else stands there.  An object that
    repeats a name is no valid value.
    """
    mark = F.xxhash64(text_col).cast("string")
    items = F.try_parse_json(F.concat(F.lit("["), text_col, F.lit(',"'), mark, F.lit('"]')))
    single = F.try_variant_get(items, "$[1]", "string") == mark
    return F.when(single, F.try_variant_get(items, "$[0]", "variant"))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field_type(v: Column, name: str) -> Column:
    """JSON type name of a top-level field (STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID for null, OBJECT<...>, ARRAY<...>), or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, name: str) -> Column:
    """True when the object has the key, even with a null value."""
    return F.try_variant_get(v, _path(name), "variant").isNotNull()


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def string_field(v: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, _path(name), "string"))


def number_field(v: Column, name: str, spark_type: str = "double") -> Column:
    """The field as ``spark_type`` when it is a JSON number, else null."""
    return F.when(is_number_type(field_type(v, name)), F.try_variant_get(v, _path(name), spark_type))


def int_field(v: Column, name: str) -> Column:
    """The field as an ``int`` when it is a whole JSON number in range, else null."""
    return F.when(field_type(v, name) == "BIGINT", F.try_variant_get(v, _path(name), "int"))


def to_json_record(*cols: Column | str, keep_nulls: bool = False) -> Column:
    """One JSON object per row from the given columns."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), opts)


__all__ = ["parse", "parse_text", "text", "variant", "field_type", "is_object", "has_key", "string_field",
           "number_field", "int_field", "to_json_record", "is_number_type"]
