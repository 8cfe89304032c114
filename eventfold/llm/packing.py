"""Packing tokenized examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments, and so many tokens that bear
loss (in instruction data, those of the answers). Examples wait in a pool. The next one for
a sequence is the one whose needs point most in the direction of the room left: the largest
dot product of the two vectors. When no whole example fits, the longest is cut to fill the rest.

Each input partition is packed where it was read, so nothing is shuffled, and a task that
runs again makes the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack as pack_numbers
from unicodedata import ucd_3_2_0 as old_characters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventfold.llm.corpus import read_documents, text_or_empty
from eventfold.llm.pieces import in_worker, shared_file

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
#: Pieces that wait for a fitting place.
POOL_PIECES = 2048
ROWS_OUT = 2000
WORD_END = "</w>"  # how tokens at the end of a word end
MARKS = b".,;:!?|#$%&*()"


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers; words met before are looked up."""

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.letters = self.tokenizer.model.tokenize  # a word of plain letters needs no other step
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(MARKS)
        if bare and bare != word and old_characters.category(bare.decode()[-1])[0] in "LN":
            # Marks after a letter or digit are split off anyway. Letters of an early Unicode version are letters to any library.
            ids = self[bare] + self[word[len(bare):]]
        elif word.isalpha():
            found = [token.id for token in self.letters(word.lower().decode())]
            ids = pack_numbers(f"<{len(found)}I", *found)
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = pack_numbers(f"<{len(found)}I", *found)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. The tokenizer drops white space and case, so words encode alone."""
        raw = text.encode("utf-8", "replace")
        if b"<|" not in raw:  # special strings keep their case
            raw = raw.lower()
        words = raw.split()
        found = list(map(self.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if not raw.isascii():
            self._learn({words[i].rstrip(MARKS) for i in new if not words[i].isascii()})
        for i in new:
            found[i] = self[words[i]]
        return b"".join(found)

    def _learn(self, words: set[bytes]) -> None:
        """Takes in the new words of letters alone with one call: each ends with a token that ends a word."""
        new = [word for word in words if len(word) <= CACHED_LENGTH and word not in self and word.decode().isalpha()]
        if len(new) < 2 or len(self) + len(new) > CACHED_WORDS:
            return
        text = b" ".join(new).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        if len(ends) == len(new):
            found = ids.tobytes()
            self.update(zip(new, [found[4 * a:4 * b] for a, b in zip([0, *ends], ends)], strict=True))


@dataclass
class Piece:
    """A run of a document's ids, from ``start`` on; the first ``free`` bear no loss."""

    doc_id: object
    ids: bytes
    start: int
    free: int
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def needs(self) -> tuple[int, int, int]:
        return len(self), 1, max(0, len(self) - self.free)

    def fitting(self, room) -> int:
        """How many of the ids fit into this room."""
        return int(min(len(self), room[0], self.free + room[2])) if room[1] > 0 else 0

    def cut(self, size: int) -> tuple[Piece, Piece]:
        """The first ``size`` ids, and the rest."""
        return (Piece(self.doc_id, self.ids[:4 * size], self.start, min(self.free, size), self.doc_tokens),
                Piece(self.doc_id, self.ids[4 * size:], self.start + size, max(0, self.free - size), self.doc_tokens))


class Packer:
    """Fills sequences from a pool of waiting pieces."""

    def __init__(self, limits: Limits, first_id: int, cut: bool = True):
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.next_id = first_id
        self.cut = cut
        self.waiting: list[Piece] = []
        self.needs = np.zeros((3, POOL_PIECES + 1))
        self.placed: list[tuple[Piece, int, int]] = []

    def add(self, piece: Piece) -> None:
        """Takes a piece in, cut into parts that fit an empty sequence."""
        while piece:
            size = piece.fitting(self.full)
            part, piece = piece.cut(size)
            if size == self.full[0]:
                self.placed.append((part, self.next_id, 0))
                self.next_id += 1
                continue
            self.needs[:, len(self.waiting)] = part.needs()
            self.waiting.append(part)
            if len(self.waiting) == POOL_PIECES:
                for _ in range(POOL_PIECES // 8):
                    self.fill()

    def fill(self) -> None:
        """Makes one sequence of waiting pieces."""
        room, offset = self.full.copy(), 0
        while self.waiting and room.min() > 0:
            needs = self.needs[:, :len(self.waiting)]
            worth = (room / self.full / self.full) @ needs
            worth[(needs > room[:, None]).any(0)] = -1
            best = int(worth.argmax())
            if worth[best] >= 0:
                piece = self._take(best)
            elif self.cut:
                longest = int(needs[0].argmax())
                piece, rest = self.waiting[longest].cut(self.waiting[longest].fitting(room))
                self.waiting[longest], self.needs[:, longest] = rest, rest.needs()
            else:
                break
            self.placed.append((piece, self.next_id, offset))
            room -= piece.needs()
            offset += len(piece)
        self.next_id += 1

    def _take(self, i: int) -> Piece:
        """Removes a waiting piece; the last one takes its place."""
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i], self.needs[:, i] = last, self.needs[:, len(self.waiting)]
        return piece

    def finish(self) -> None:
        while self.waiting:
            self.fill()


SCHEMA = "start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


def pack(examples: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """One row per placed piece: its document, its ids and its place in a sequence.

    ``examples`` has ``doc_id`` and ``text``; an optional ``prompt`` goes before the text and
    bears no loss. Each document ends with the id ``END_ID``, so an empty or null one is that
    id alone. ``ids`` holds little-endian 32-bit numbers. Without ``cut``, only examples too
    long for a sequence are cut. Sequence ids are unique and rise within a partition.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("each limit must be at least 1")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shared = shared_file(examples.sparkSession, path)
    prompt = text_or_empty("prompt") if "prompt" in examples.columns else F.lit("")
    narrow = examples.select("doc_id", text_or_empty().alias("text"), prompt.alias("prompt"))
    schema = f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, {SCHEMA}"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = in_worker(WordIds, shared), np.array([END_ID], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << 33, cut)
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                free = words.encode(before)
                ids = free + words.encode(text) + end
                packer.add(Piece(doc_id, ids, 0, len(free) // 4, len(ids) // 4))
                if len(packer.placed) >= ROWS_OUT:
                    yield _rows(packer, id_type)
        packer.finish()
        yield _rows(packer, id_type)

    return narrow.mapInArrow(packed, schema)


def _rows(packer: Packer, id_type: pa.DataType) -> pa.RecordBatch:
    placed, packer.placed = packer.placed, []
    columns = {
        "doc_id": pa.array([p.doc_id for p, _, _ in placed], id_type),
        "start": pa.array([p.start for p, _, _ in placed], pa.int64()),
        "length": pa.array([len(p) for p, _, _ in placed], pa.int64()),
        "ids": pa.array([p.ids for p, _, _ in placed], pa.binary()),
        "loss_tokens": pa.array([int(p.needs()[2]) for p, _, _ in placed], pa.int64()),
        "doc_tokens": pa.array([p.doc_tokens for p, _, _ in placed], pa.int64()),
        "sequence_id": pa.array([s for _, s, _ in placed], pa.int64()),
        "offset": pa.array([o for _, _, o in placed], pa.int64()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def pack_plain(documents: DataFrame, tokenizer: str | None = None, tokens: int = Limits.tokens) -> DataFrame:
    """:func:`pack` for plain texts, where only the number of tokens limits a sequence.

    Columns other than ``doc_id`` and ``text`` are left out, also one named ``prompt``.
    """
    return pack(documents.select("doc_id", "text"), tokenizer, Limits(tokens, segments=tokens, loss_tokens=tokens))


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return _with_checksum(pack_plain(read_documents(spark, base_dir), tokenizer))


__all__ = ["Limits", "Packer", "Piece", "WordIds", "pack", "pack_plain", "packed_documents"]
