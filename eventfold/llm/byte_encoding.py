"""Exact byte-level BPE as a stream, and its inverse.

Merging normally needs a whole word. Here the merge list itself tells how far the end of a
text can change the tokens before it, so tokens further back than this lookahead are given out
at once, and a word of any length takes the memory of one block. Decoding is a stream too: a
state machine turns bytes into text and holds back only the start of an unfinished character.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventfold.llm.corpus import map_texts, read_documents
from eventfold.llm.pieces import in_worker, shared_file

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED = 1_000_000
CACHED_LENGTH = 64
#: Characters of a long word, and ids of a text, that are taken in one step.
WORD_BLOCK, ID_BLOCK = 1 << 12, 1 << 14
#: Texts over this length are cut one piece at a time, not all at once.
LONG_TEXT = 1 << 20
#: Texts of an Arrow batch that are encoded before their rows are passed on.
ROWS = 500

#: White space (four control characters are none to tokenizers) and what follows it up to the next.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: How this kind of tokenizer cuts a text into words; merges never cross a cut.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The byte behind each character of the vocabulary: printable ones stand for themselves."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    others = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merge list, and how many bytes at the end of a text may still change their tokens."""

    def __init__(self, single: list[int], rules: list[tuple[int, int, int]], sizes: dict[int, int]):
        self.single, self.sizes = single, sizes
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
        self.merged = [merged for _, _, merged in rules]
        self.lookahead = self._lookahead(rules)

    def _lookahead(self, rules: list[tuple[int, int, int]]) -> int:
        """The sufficient lookahead; the largest integer if the list allows none.

        Two texts that begin alike have the same tokens up to some boundary. A merge moves it
        back by its left token, if a right token begins at the boundary in one of the texts
        only. That right token begins with the left token of the merge that moved the boundary
        before. So the bound is the heaviest such chain of ever later merges.
        """
        begins_with: dict[int, int] = {}
        reach: dict[int, int] = {}
        made = set(self.single)
        for left, right, merged in rules:
            if left not in made or right not in made or merged in made:
                return sys.maxsize  # merges would not happen in the order of the list
            made.add(merged)
            furthest, first = 0, right
            while first is not None:
                furthest = max(furthest, reach.get(first, 0))
                first = begins_with.get(first)
            reach[left] = max(reach.get(left, 0), furthest + self.sizes[left])
            begins_with[merged] = left
        return max(reach.values(), default=0)

    def merge(self, data: bytes) -> list[int]:
        """The tokens of some bytes after all merges: first in the list first, then leftmost."""
        ids = [self.single[b] for b in data]
        if len(ids) > CACHED_LENGTH:
            return self._merge_block(ids)
        rank_of, last = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, last) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < last:
            i = ranks.index(rank)
            ids[i:i + 2] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), last)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), last)
        return ids

    def _merge_block(self, ids: list[int]) -> list[int]:
        """The same for many bytes, with the open merges in a heap."""
        after, before = [*range(1, len(ids)), len(ids)], [*range(-1, len(ids) - 1)]
        ids.append(-1)  # ends the block; also stands before its first token
        rank_of = self.ranks.get
        waiting = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i] if ids[i] >= 0 else -1
            if rank_of((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < len(before):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if (found := rank_of((ids[a], ids[b]))) is not None:
                    heapq.heappush(waiting, (found, a))
        return [i for i in ids if i >= 0]


class Transducer:
    """Tokens of bytes that arrive in parts; each token is given out once nothing can change it."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.held = b""

    def feed(self, data: bytes) -> list[int]:
        self.held += data
        stable = len(self.held) - self.merges.lookahead
        if stable <= 0:
            return []
        given, end = [], 0
        for token in self.merges.merge(self.held):
            if end + self.merges.sizes[token] > stable:
                break
            end += self.merges.sizes[token]
            given.append(token)
        self.held = self.held[end:]
        return given

    def finish(self) -> list[int]:
        """The tokens of what is held when the word ends."""
        rest, self.held = self.held, b""
        return self.merges.merge(rest)


class Encoder(dict):
    """Token ids of pieces of text, as bytes; pieces and words met before are looked up."""

    def __init__(self, file: bytes):
        super().__init__()
        model = json.loads(file)
        vocabulary, bytes_of = model["model"]["vocab"], byte_characters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.merges = Merges([vocabulary[c] for c, _ in sorted(bytes_of.items(), key=lambda x: x[1])],
                             [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
                             {i: len(token) for token, i in vocabulary.items()})
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in model["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words, self.newer, self.words_with_newer = _word_patterns(Tokenizer.from_str(file.decode()))
        self.of_word: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        newer = not piece.isascii() and self.newer.search(piece)
        found = b"".join([self.of_word.get(word) or self._word(word)
                          for word in (self.words_with_newer if newer else self.words).findall(piece)])
        return _keep(self, piece, found)

    def _word(self, word: str) -> bytes:
        transducer = Transducer(self.merges)
        parts = [transducer.feed(word[i:i + WORD_BLOCK].encode()) for i in range(0, len(word), WORD_BLOCK)]
        return _keep(self.of_word, word, array("i", chain(*parts, transducer.finish())).tobytes())

    def _pieces(self, text: str) -> Iterable[bytes]:
        found = PIECES.findall(text) if len(text) <= LONG_TEXT else (piece[0] for piece in PIECES.finditer(text))
        return map(self.__getitem__, found)

    def encode(self, text: str) -> np.ndarray:
        """All token ids of a text. A special token's own string stands for that token."""
        found, at = [], 0
        for special in self.specials.finditer(text):
            found += [*self._pieces(text[at:special.start()]), self.special[special[0]]]
            at = special.end()
        found += self._pieces(text[at:] if at else text)
        return np.frombuffer(b"".join(found), np.int32)


def _keep(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
    if len(text) <= CACHED_LENGTH:
        if len(known) >= CACHED:
            known.clear()
        known[text] = ids
    return ids


def _word_patterns(library: Tokenizer) -> tuple[regex.Pattern, regex.Pattern, regex.Pattern]:
    """Patterns for words, for characters unknown to the library, and for words among those.

    The library's character tables can be older than Python's: a letter added since is a mark
    to it. After another mark, such a character does not start a word of its own.
    """
    known = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(128, 0xD800), range(0xE000, 0x110000))))))
    marked = library.pre_tokenizer.pre_tokenize_str("".join("!" + c for c in known))
    newer = [ord(known[i // 2]) for _, (start, end) in marked if end - start > 1 for i in range(start, end - 1, 2)]
    runs = [[code for _, code in run] for _, run in groupby(enumerate(newer), lambda x: x[1] - x[0])]
    chosen = "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
    plain = regex.compile(WORDS.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
    if not chosen:
        return plain, regex.compile(r"(?!)"), plain
    letter, number = rf"[\p{{L}}--[{chosen}]]", rf"[\p{{N}}--[{chosen}]]"
    exact = WORDS.replace(r"[^\s{L}{N}]", rf"[^\s{letter}{number}]").replace("{L}", letter).replace("{N}", number)
    return plain, regex.compile(f"[{chosen}]"), regex.compile("(?V1)" + exact)


class Decoder:
    """Texts of token ids; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, file: bytes):
        model, bytes_of = json.loads(file), byte_characters()
        self.tokens = {i: bytes(map(bytes_of.__getitem__, token)) for token, i in model["model"]["vocab"].items()}
        self.tokens |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}

    def stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of ids that arrive in parts, each character as soon as it is complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, part.tolist())))
        yield machine.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.stream(ids[i:i + ID_BLOCK] for i in range(0, len(ids), ID_BLOCK)))


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(documents: DataFrame, tokenizer: str | None = None, round_trip: bool = False) -> DataFrame:
    """``doc_id, ids`` of every document; a null or empty text has no ids.

    Repeated rows are encoded each. ``tokenizer`` is the path of a byte-level BPE file of the
    ``tokenizers`` library, by default the usual one in the folder ``TOKENIZER_DIR``. With
    ``round_trip`` there is also ``text``, decoded from the ids in the same pass.
    """
    shared = shared_file(documents.sparkSession, _path(tokenizer))

    def ids(texts: list[str]) -> dict[str, pa.Array]:
        encoder = in_worker(Encoder, shared)
        found = [encoder.encode(text) for text in texts]
        starts = np.cumsum([0, *map(len, found)], dtype=np.int32)
        made = {"ids": pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))}
        if round_trip:
            decoder = in_worker(Decoder, shared)
            made["text"] = pa.array(map(decoder.decode, found), pa.string())
        return made

    return map_texts(documents, ids, "ids array<int>" + ", text string" * round_trip, rows=ROWS)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` of encoded documents; null ids give an empty text."""
    shared = shared_file(encoded.sparkSession, _path(tokenizer))
    narrow = encoded.select("doc_id", "ids")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = in_worker(Decoder, shared)
        for batch in batches:
            found = [decoder.decode(np.array(x or [], np.int32)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["doc_id", "ids", "text"])

    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(texts, f"doc_id {id_type}, ids array<int>, text string")


def encoded_digests(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of ids and decoded text."""
    both = encode(read_documents(spark, base_dir), tokenizer, round_trip=True)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


__all__ = ["Decoder", "Encoder", "Merges", "Transducer", "decode", "encode", "encoded_digests"]
