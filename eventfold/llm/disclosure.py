"""Personal data, and the words beside it that would still give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Taking
them out is not enough where a rare word, such as a name, keeps turning up beside the same
address: it identifies the person as well. How much a term discloses of an entity is their
pointwise mutual information over the corpus as a share of all the information the entity
carries: one if the term occurs beside that entity only, zero if it occurs anywhere alike.
Every pair is judged, also one that was seen once; the fewer documents speak for it, the lower
is its estimate. A telling term is treated wherever it stands in a document that holds the entity.
Terms above the upper threshold are removed, those above the lower one are reduced to their
initial. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.corpus import read_documents, text_or_empty
from eventfold.session import checkpointed

#: Kinds in the order in which spans with one start are listed. The lookbehinds and
#: possessive quantifiers only save attempts that must fail.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain to be searched for a kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
#: A word that stands alone, not as part of an address.
BEFORE_TERM, AFTER_TERM = r"(?<![\p{L}\p{N}@._%+-])", r"(?![\p{L}\p{N}@_%+-]|\.[\p{L}\p{N}])"
TERM = BEFORE_TERM + r"\p{L}{3,}+" + AFTER_TERM
#: A term is beside an entity if it lies within so many bytes of it.
CONTEXT_BYTES = 80
#: So many documents with a term count as if the entity were as rare beside it as anywhere.
SMOOTHING = 0.5
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Places worked out in one go.
BLOCK = 64


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, zero: Column, combine) -> Column:
    """For each value, all values before it combined; ``combine`` must be associative.

    An array is copied whenever it grows. So results are worked out in short blocks, each
    starting from what the blocks before it amount to.
    """
    def running(some: Column, first: Column) -> Column:
        return F.aggregate(some, F.array(first), lambda done, value: F.array_append(done, combine(F.element_at(done, -1), value)))

    def in_blocks(values: Column) -> Column:
        count = F.ceil(F.size(values) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                             lambda i: F.slice(values, (i - 1) * BLOCK + 1, F.lit(BLOCK)))
        return _let(blocks, lambda blocks: F.flatten(F.zip_with(
            blocks, F.slice(running(F.transform(blocks, lambda b: F.aggregate(b, zero, combine)), zero), F.lit(1), F.size(blocks)),
            lambda block, first: F.slice(running(block, first), F.lit(1), F.size(block)))))

    return _let(values, in_blocks)


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches from left to right, with their places in characters and in bytes.

    The texts between matches and the matches themselves add up to the places.
    """
    def size(chars: Column, size_in_bytes: Column) -> Column:
        return F.struct(chars.cast("long").alias("chars"), size_in_bytes.cast("long").alias("bytes"))

    def span(pair: Column, before: Column) -> Column:
        start, first = before["chars"] + F.char_length(pair["gap"]), before["bytes"] + F.octet_length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.char_length(pair["value"])).alias("end"), first.alias("from_byte"),
                        (first + F.octet_length(pair["value"])).alias("to_byte"), pair["value"].alias("value"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _let(found, lambda values: F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(values)), values,
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))))
    sizes = lambda pairs: F.transform(pairs, lambda p: size(F.char_length(p["gap"]) + F.char_length(p["value"]),
                                                            F.octet_length(p["gap"]) + F.octet_length(p["value"])))
    before = lambda pairs: _before(sizes(pairs), size(F.lit(0), F.lit(0)),
                                   lambda a, b: size(a["chars"] + b["chars"], a["bytes"] + b["bytes"]))
    return _let(pairs, lambda pairs: F.zip_with(pairs, before(pairs), span))


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(BYTE_PARTS)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


FOUND = "start bigint, rank int, `end` bigint, from_byte bigint, to_byte bigint, kind string, value string"


def _none_found() -> Column:
    return F.array().cast(f"array<struct<{FOUND}>>")


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["from_byte"].alias("from_byte"),
        m["to_byte"].alias("to_byte"), F.lit(kind).alias("kind"), m["value"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(_none_found())


def personal_data(text: Column) -> Column:
    """The spans of all kinds by start, then kind: an array of structs."""
    return F.sort_array(F.concat(*[_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _words(text: Column) -> Column:
    """The different whole words of a text, as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def _terms_beside(raw: Column, span: Column) -> Column:
    """The different whole words near a span of a text's bytes, in lower case."""
    first = F.greatest(span["from_byte"] - CONTEXT_BYTES, F.lit(0))
    before = F.substr(raw, (first + 1).cast("int"), (span["from_byte"] - first).cast("int")).cast("string")
    before = F.when(first > 0, F.regexp_extract(before, r"(?s)^\S*(.*)$", 1)).otherwise(before)
    after = F.substr(raw, (span["to_byte"] + 1).cast("int"), F.lit(CONTEXT_BYTES)).cast("string")
    after = F.when(F.octet_length(after) == CONTEXT_BYTES, F.regexp_replace(after, r"\S+$", "")).otherwise(after)
    return F.array_distinct(F.transform(F.concat(_words(before), _words(after)), F.lower))


def _entity(span: Column) -> Column:
    bare = F.when(span["kind"] == "email", F.lower(span["value"])).otherwise(F.regexp_replace(span["value"], "[^0-9.]", ""))
    return F.concat_ws(":", span["kind"], bare)


def _row_key() -> Column:
    """Tells rows apart even where ids repeat; whole copies of a row share it."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(text_or_empty()).cast("string"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, row_key, row, spans, beside, text``: the spans of every document and the words near them.

    ``row`` is a number of its own for every row, also for copies. Only texts with spans are kept.
    """
    spans = documents.select("doc_id", _row_key().alias("row_key"), text_or_empty().alias("text"),
                             personal_data(text_or_empty()).alias("spans"))
    beside = _let(F.col("text").cast("binary"), lambda raw: F.transform(
        "spans", lambda s: F.struct(_entity(s).alias("entity"), _terms_beside(raw, s).alias("terms"))))
    return checkpointed(spans.select("doc_id", "row_key", F.monotonically_increasing_id().alias("row"), "spans", beside.alias("beside"),
                                     F.when(F.size("spans") > 0, F.col("text")).alias("text")))


def revealing_terms(found: DataFrame, documents: DataFrame) -> DataFrame | None:
    """``row_key, terms``: all places of terms that disclose an entity of their document; None if no document has any entity."""
    near = found.select("row", F.explode("beside").alias("b")).select(
        "row", F.col("b.entity").alias("entity"), F.explode_outer("b.terms").alias("term"))
    if near.isEmpty():
        return None
    pairs = near.where("term is not null").groupBy("entity", "term").agg(F.count_distinct("row").alias("together"))
    with_entity = near.groupBy("entity").agg(F.count_distinct("row").alias("with_entity"))
    words = F.array_distinct(F.transform(_words(text_or_empty()), F.lower))
    with_term = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    anywhere = F.col("with_entity") / F.lit(float(found.count()))
    beside_term = (F.col("together") + SMOOTHING * anywhere) / (F.col("with_term") + SMOOTHING)
    telling = (pairs.join(with_entity, "entity").join(with_term, "term").where(anywhere < 1)
               .withColumn("disclosure", 1 - F.log(beside_term) / F.log(anywhere)).where(F.col("disclosure") >= GENERALISE_FROM))
    held = found.where("text is not null")
    written = held.select("row", F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    # Where a term tells of two entities, the stricter treatment holds.
    named = (written.join(telling.select("entity", "term", "disclosure"), "term")
             .join(near.select("row", "entity").distinct(), ["row", "entity"])
             .groupBy("row", "word").agg(F.max("disclosure").alias("disclosure"))
             .groupBy("row").agg(F.collect_list("word").alias("words"),
                                 F.collect_list(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("word"))).alias("removed")))
    pattern = F.concat(F.lit(BEFORE_TERM + "(?:"), F.array_join("words", "|"), F.lit(")" + AFTER_TERM))
    places = F.transform(matches(F.col("text"), pattern), lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), m["end"].alias("end"), m["from_byte"].alias("from_byte"),
        m["to_byte"].alias("to_byte"), F.lit("term").alias("kind"),
        F.when(F.array_contains("removed", m["value"]), "").otherwise(F.substring(m["value"], 1, 1)).alias("value")))
    return checkpointed(held.join(named, "row").select("row_key", places.alias("terms")).dropDuplicates(["row_key"]))


def _with_terms(rows: DataFrame, terms: DataFrame | None) -> DataFrame:
    """``rows`` with ``spans`` of both personal data and revealing terms."""
    if terms is None:
        return rows
    joined = rows.join(terms, "row_key", "left")
    return joined.withColumn("spans", F.sort_array(F.concat("spans", F.coalesce("terms", _none_found()))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced: personal data by its kind, terms by their initial or nothing.

    Where spans overlap, the later one covers only what the earlier one leaves.
    """
    def cut(span: Column, byte: Column) -> Column:
        put = F.when(span["kind"] != "term", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(
            F.when(span["value"] == "", "").otherwise(F.concat(span["value"], F.lit("."))))
        step = F.struct(byte.alias("skip"), (F.greatest(byte, span["from_byte"]) - byte).alias("size"), put.alias("put"))
        return F.when(span["to_byte"] > byte, step)

    def joined(raw: Column, spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["to_byte"])
        cuts = F.zip_with(spans, _before(ends, F.lit(0).cast("long"), lambda a, b: F.greatest(a, b)), cut)
        kept = F.transform(F.filter(cuts, lambda c: c.isNotNull()), lambda c: F.concat(
            F.substr(raw, (c["skip"] + 1).cast("int"), c["size"].cast("int")).cast("string"), c["put"]))
        rest = F.substr(raw, (F.coalesce(F.array_max(ends), F.lit(0)) + 1).cast("int"), F.octet_length(raw)).cast("string")
        return F.concat(F.array_join(kept, ""), rest)

    # Each is named once here, so the optimizer does not repeat the search for the spans.
    return _let(F.struct(text.cast("binary").alias("raw"), spans.alias("spans")), lambda row: joined(row["raw"], row["spans"]))


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing terms taken out; null texts become empty."""
    terms = revealing_terms(find_personal_data(documents), documents)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = documents.select(row.alias("row"), _row_key().alias("row_key"), text_or_empty().alias("text"),
                            personal_data(text_or_empty()).alias("spans"))
    clean = _with_terms(rows, terms).withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data and revealing terms in every document."""
    documents = read_documents(spark, base_dir)
    found = find_personal_data(documents)
    rows = _with_terms(found, revealing_terms(found, documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return rows.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


__all__ = ["find_personal_data", "matches", "personal_data", "personal_data_spans", "redacted", "revealing_terms", "sanitised"]
