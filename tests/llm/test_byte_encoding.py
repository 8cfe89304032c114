"""The streaming byte encoder against the library that defines its results."""

import os
import random

import pytest
from tokenizers import Tokenizer

from eventfold.llm import byte_encoding
from eventfold.llm.byte_encoding import Decoder, Encoder, Merges, Transducer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
FILE = os.path.join(FOLDER, byte_encoding.TOKENIZER_FILE)

# Made-up texts with odd spacing, scripts, newly assigned letters and strings of special tokens.
PARTS = [*"ab 12!?_ \n\t'sé漢😀\x1c\x1f\x85\xa0 ʼՠ", "\U0003fc36", "՘", "₝", "<|endoftext|>", " the", "'ll", "   "]
LONG = ["a" * 9000, "-=" * 5000, "thethe" * 1500, " " * 9000 + "x", "漢字" * 3000, "x <|endoftext|> y<|endoftext|>"]


def random_texts(count: int, seed: int = 1) -> list[str]:
    choose = random.Random(seed)
    return ["".join(choose.choice(PARTS) for _ in range(choose.randrange(60))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, "rb") as file:
        return Encoder(file.read())


def test_ids_and_texts_equal_the_library(encoder, library):
    with open(FILE, "rb") as file:
        decoder = Decoder(file.read())
    for text in [*random_texts(5000), *LONG]:
        want = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert got.tolist() == want, text
        assert decoder.decode(got) == library.decode(want, skip_special_tokens=False)
        assert decoder.decode(got[1:]) == library.decode(want[1:], skip_special_tokens=False)  # may cut a character


@pytest.mark.parametrize("step", [1, 7, 500])
def test_tokens_of_a_stream_do_not_depend_on_its_parts(encoder, library, step):
    for text in LONG[:3]:
        data, transducer, ids, held = text[:4000].encode(), Transducer(encoder.merges), [], 0
        for i in range(0, len(data), step):
            ids += transducer.feed(data[i:i + step])
            held = max(held, len(transducer.held))
        assert ids + transducer.finish() == library.encode(text[:4000], add_special_tokens=False).ids
        assert held <= encoder.merges.lookahead + max(encoder.merges.sizes.values()) + step


def test_lookahead_holds_for_random_merge_lists():
    choose = random.Random(3)
    for _ in range(60):
        sizes, rules = {0: 1, 1: 1}, []
        strings = {"a": 0, "b": 1}
        while len(rules) < 12:
            left, right = choose.choice(list(strings)), choose.choice(list(strings))
            if left + right not in strings:
                rules.append((strings[left], strings[right], len(sizes)))
                strings[left + right] = len(sizes)
                sizes[len(sizes)] = len(left + right)
        merges = Merges([0, 1], rules, sizes)
        for _ in range(40):
            data = bytes(choose.randrange(2) for _ in range(choose.randrange(1, 200)))
            transducer = Transducer(merges)
            ids = [i for b in data for i in transducer.feed(bytes([b]))] + transducer.finish()
            assert ids == merges.merge(data) == merges._merge_block([*data])


def test_a_list_out_of_order_allows_no_lookahead():
    merges = Merges([0, 1], [(2, 0, 3), (0, 1, 2)], {0: 1, 1: 1, 2: 2, 3: 3})
    transducer = Transducer(merges)
    assert transducer.feed(bytes([0, 1, 0] * 50)) == []
    assert transducer.finish() == [3] * 50


def test_documents(spark, library):
    texts = [None, "", *random_texts(200), *LONG, "same", "same"]
    rows = [(i, t, "made up", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, `meta.url` int")
    encoded = byte_encoding.encode(documents)
    decoded = {r.doc_id: r for r in byte_encoding.decode(encoded).collect()}
    both = {r.doc_id: r for r in byte_encoding.encode(documents, round_trip=True).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i].ids == both[i].ids == want
        assert decoded[i].text == both[i].text == (text or "")
    assert byte_encoding.encode(documents.limit(0)).count() == 0
