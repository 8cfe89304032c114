"""Token operators against the libraries that define their results."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventfold.llm import packing, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")

# Made-up texts with odd spacing, marks, scripts and strings that look like special tokens.
TEXTS = [None, "", "   ", "a  b", " a b ", "\ta\nb\x0b\x1c c\x85d\xa0e", "one line\n\n\nand  another \n end.", "ﬁ Å a\x00b",
         "x" * 3000, " " * 3000 + "a", "😀 漢字​", "▁a▁▁b", "<s> <0x41> <unk>", "<|startoftext|> a<|endoftext|>B <|ENDOFTEXT|>",
         "It's IT'S don't. rock'n'roll! foo**.bar(baz)", "K İ ς ΣΑΣ", "1234567890" * 40, "thethethe" * 200, "a ́b", "m². e_. _(x)"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def test_counts_equal_the_library(documents, pieces):
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i].n_tokens == len(pieces.encode(text or "")), text
        assert rows[i].n_bytes == len((text or "").encode())


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing_places_every_id_once_within_all_limits(spark, limits):
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    # Made-up instructions: the prompt bears no loss.
    rows = [(i, t, "Say it again: " * (i % 4)) for i, t in enumerate(TEXTS * 3)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(2)
    placed = packing.pack(examples, limits=limits).toPandas()
    for doc_id, of_doc in placed.groupby("doc_id"):
        of_doc = of_doc.sort_values("start")
        want = [*(i for part in (rows[doc_id][2], rows[doc_id][1] or "") for i in library.encode(part, add_special_tokens=False).ids), 1]
        assert np.frombuffer(b"".join(of_doc.ids), "<u4").tolist() == want
        assert of_doc.start.tolist() == [0, *of_doc.length.cumsum()[:-1]]
    assert placed.doc_id.nunique() == len(rows)
    for _, sequence in placed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments
        assert sequence.loss_tokens.sum() <= limits.loss_tokens


def test_short_texts_fill_their_sequences(spark):
    texts = [f"this is short text {i}" for i in range(5000)]  # made up for the test
    documents = spark.createDataFrame([(i, t, "my prompt") for i, t in enumerate(texts)], "doc_id long, text string, prompt string").coalesce(1)
    placed = packing.pack_plain(documents).toPandas()
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert placed.length.sum() == sum(len(e.ids) + 1 for e in library.encode_batch(texts, add_special_tokens=False))
    sizes = placed.groupby("sequence_id").length.sum()
    assert sizes.max() <= 2048 and placed.length.sum() >= 0.95 * 2048 * len(sizes)


def test_words_are_not_sent_to_the_tokenizer_one_by_one():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), "rb") as file:
        words = packing.WordIds(file.read())
    library, single = words.tokenizer, []

    class Counting:
        encode_batch_fast = library.encode_batch_fast

        def encode(self, word, **options):
            single.append(word)
            return library.encode(word, **options)

    words.tokenizer = Counting()
    for text in ("Zwölfte übung. Größte, élève! Ñandú? plainword another, third.", "Lone."):
        assert words.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sorted(single) == ["!", ",", ".", "?"]


def test_double_spaces_keep_the_shortcut(pieces):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.WordTokens(file.read())
    text = "the house  and   the garden.  It is  " * 3
    assert counter.count(text) == len(pieces.encode(text))
    assert set(counter) >= {"garden.", "▁▁It"} and not any("the house" in word for word in counter)


def test_uncut_examples_stay_whole_and_checksums_match(spark):
    examples = spark.createDataFrame([(i, "word " * (i % 30)) for i in range(200)], "doc_id long, text string").coalesce(1)
    placed = packing.pack(examples, limits=packing.Limits(tokens=50), cut=False)
    assert placed.count() == 200
    row = placed.withColumn("sum", F.crc32("ids")).first()
    assert row["sum"] == zlib.crc32(bytes(row.ids))
