"""Operators on whole documents against plain versions, on made-up texts with odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfold.llm import adaptive_rules, disclosure, exact_dedup, hilbert_sharding, line_quality, near_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, digest string, spans int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, a repeated row, nulls, an empty and a very long text, ties."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0]] * 40 + [None, "", "", "é\n \né\né", " ".join(rng.choices(words, k=20_000))]
    near = texts[3].split()
    texts += [" ".join([*near, w]) for w in words[:10]]
    made = [(i, t, rng.choice(["en", None]), f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return [*made, made[5], (None, "no id", "en", "s1", None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.char_length(text).cast("string")])
def test_exact_groups_even_if_digests_collide(documents, rows, digest):
    size, keep = Counter(), {}
    for doc_id, text, *_ in rows:
        size[text or ""] += 1
        keep[text or ""] = max(keep.get(text or "", -1), -1 if doc_id is None else doc_id)
    want = sorted((-1 if r[0] is None else r[0], keep[r[1] or ""], size[r[1] or ""]) for r in rows)
    found = exact_dedup.duplicate_groups(documents, digest).fillna(-1, ["doc_id", "keep_id"]).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == want


def test_one_row_per_text_stays_with_all_columns(documents, rows):
    kept = exact_dedup.without_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.text for r in kept.collect()) == sorted({r[1] or "" for r in rows})


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = near_dedup.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    mask = (1 << 64) - 1
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4}
    assert {(min(r), max(r)) for r in map(tuple, found)} == want and len(found) == len(want)


def test_near_duplicates_leave_one_of_each_group(documents):
    groups = near_dedup.near_duplicate_groups(documents)
    assert groups.count() == documents.count()
    kept = near_dedup.without_near_duplicates(documents.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert kept.columns == documents.columns
    assert kept.count() == groups.where("doc_id is not null").select("component_id").distinct().count()


def test_revealing_terms_are_taken_out(spark):
    # Made-up addresses: the name stands beside one of them only, the other words everywhere.
    filler = ["the meeting was moved again", "please send the report", "lunch is ready now", "see the notes of today"]
    texts = [f"{f} write to Zebulon at zeb@mail.test {f}" for f in filler] + [f"{f} write to them at x{i}@mail.test" for i, f in enumerate(filler * 8)]
    made = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(made).collect()}
    assert len(clean) == made.count()
    for i, text in enumerate(texts[:4]):
        assert clean[i] == text.replace("Zebulon", "").replace("zeb@mail.test", "[EMAIL]")
    assert clean[4] == texts[4].replace("x0@mail.test", "[EMAIL]") and clean[len(texts)] == ""


def test_rare_and_repeated_terms_are_judged(spark):
    # Made-up names and addresses: one stands in a single text, one in a footer that is always the same.
    words = "please ask about lunch and the report then write with kind regards from our office".split()
    rng = random.Random(3)
    plain = [" ".join(rng.sample(words, len(words))) for _ in range(300)]
    texts = ["please ask Yolanda at yo@mail.test about lunch", *(f"{t}\nkind regards from Xaver xav@mail.test" for t in plain[:30]), *plain]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(made).collect()}
    assert clean[0] == "please ask Y. at [EMAIL] about lunch"
    assert [clean[i + 1] for i in range(30)] == [f"{t}\nkind regards from  [EMAIL]" for t in plain[:30]]
    assert [clean[i + 31] for i in range(300)] == plain


def test_telling_terms_are_treated_all_over_their_document(spark):
    # Made-up names and addresses: the first mention is far from the address, and one text has the name only.
    common = "this is about the meeting we had and the notes from it " * 8
    texts = [f"{i} Dear QUENTIN, é {common}write to Quentin at qu@mail.test {common}Yours, Quentin" for i in range(6)]
    made = spark.createDataFrame(list(enumerate([*texts, "Quentin is a name", *[f"Dear all, write to them at this address. Yours, {common}"] * 200])),
                                 "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(made).collect()}
    for i, text in enumerate(texts):
        assert clean[i] == text.replace("QUENTIN", "Q.").replace("Quentin", "Q.").replace("qu@mail.test", "[EMAIL]")
    assert clean[6] == "Quentin is a name"


def test_curve_visits_neighbours_and_shards_are_even(documents):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(hilbert_sharding.curve_index(grid, 3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(1) == 1).all()
    placed = hilbert_sharding.assign_shards(documents, ["lang", "source"], 7).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(placed) == documents.count() and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()


def test_texts_count_by_their_whole_value(spark, tmp_path):
    # Made-up sources that differ at the end only; one of them holds most rows.
    sources = ["common-crawl-2023"] * 500 + ["common-crawl-2024"] * 100 + ["common-crawl-2024b"] * 100 + [None] * 20
    rows = spark.createDataFrame([(i, "x" * (i % 50), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    places = {r.value: r.place for r in hilbert_sharding.value_places(rows, "source").collect()}
    assert places == {None: 0, "common-crawl-2023": 20, "common-crawl-2024": 520, "common-crawl-2024b": 620}
    hilbert_sharding.write_along_curve(rows, ["source"], path := str(tmp_path / "files"), 8)
    written = spark.read.parquet(path)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    per_file = written.groupBy(F.input_file_name()).agg(F.count_distinct("source").alias("n")).collect()
    assert len(per_file) > 3 and sum(r.n == 1 for r in per_file) >= len(per_file) - 3


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_spans_of_personal_data_equal_a_plain_version(spark):
    # Made-up numbers and addresses in every kind of neighbourhood.
    choose = random.Random(9)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0018", "+1.23", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "007.8.9.10",
             "a@b.c", "x.y+z@mail-1.test.", "@", "a@b", "é", "😀", " ", "\n", "-", ".", "+", "12", "word", "5500005555555559"]
    texts = ["".join(choose.choice(parts) for _ in range(choose.randrange(1, 25))) for _ in range(1500)]
    texts.append("é a@b.c 10.0.0.1 " * 3000)
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = made.select("doc_id", disclosure.personal_data(F.col("text")).alias("s")).collect()
    for doc_id, spans in found:
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(PLAIN_PATTERNS.items())
                      for m in re.finditer(pattern, texts[doc_id]) if valid(m[0]))
        assert [(s.start, s["rank"], s.end, s.kind) for s in spans] == want, texts[doc_id]


def _counts(text):
    words = (text or "").split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return len(words), len(covered), len(lines) - len(set(lines))


def test_rule_counts_equal_a_plain_version(documents, rows):
    found = adaptive_rules.judged(documents).collect()
    assert sorted((r.n_words, r.n_repeat_words, r.n_dup_lines) for r in found) == sorted(_counts(r[1]) for r in rows)


@pytest.mark.parametrize("junk_percent", [0, 24, 30, 50, 80])
def test_junk_does_not_raise_the_limit_of_its_source(spark, junk_percent):
    # Made-up texts: in the junk every word ends in symbols; a forum writes some symbols everywhere.
    rng = random.Random(junk_percent)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    made = []
    for i in range(400):
        text = rng.sample(words, 80)
        junk = i % 100 < junk_percent
        made.append((2 * i, " ".join(w + "#" * rng.randint(1, 4) for w in text) if junk else " ".join(text), "en", "mixed", not junk))
        made.append((2 * i + 1, " ".join(w + "#" * (k % 10 < 7 + i % 3) for k, w in enumerate(text)), "en", "forum", True))
    documents = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, good boolean")
    kept = {r.doc_id: r.kept for r in adaptive_rules.judged(documents).collect()}
    assert kept == {r[0]: r[4] for r in made}


def test_models_tell_made_up_classes_apart():
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(200)]
    plain = [" ".join(rng.choices(words, k=60)) + ".\n" + " ".join(rng.choices(words, k=40)) for _ in range(120)]
    rude = [t + " wretchling" for t in plain[:60]]  # an invented insult
    model = toxicity.train([*((t, 0) for t in plain[60:]), *((t, 1) for t in rude)])
    weights = toxicity.WordWeights(model)
    fresh = " ".join(rng.choices(words, k=80))
    assert toxicity.score_text(fresh + " wretchlings", weights) > toxicity.score_text(fresh, weights)
    junk = ["### ".join(t.split()[:50]) for t in plain]
    quality = line_quality.train([*((t, 1) for t in plain[:80]), *((t, 0) for t in junk[:80])])
    scores = line_quality.score_texts([*plain[80:], *junk[80:], ""], quality)
    assert (scores[:40] > 0.5).all() and (scores[40:80] < 0.5).all() and 0 <= scores[80] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = toxicity.train([])
    for made in (exact_dedup.duplicate_groups(none), near_dedup.near_duplicate_groups(none), disclosure.sanitised(none),
                 adaptive_rules.judged(none), hilbert_sharding.assign_shards(none, ["lang"]), toxicity.without_toxic(none, model),
                 line_quality.score(none, line_quality.train([]))):
        assert made.count() == 0


def test_checksums(documents, rows):
    placed = hilbert_sharding.assign_shards(documents, ["source"]).collect()
    assert sorted(r.text_crc32 for r in placed) == sorted(zlib.crc32((r[1] or "").encode()) for r in rows)
