"""A sentencepiece BPE vocabulary, its merges, and texts cut where no merge can reach."""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass
from zlib import crc32

import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession

SPACE = "▁"  # sentencepiece writes a space as this character
MODEL_FILE = "piece_bpe_32k.model"
LINES = re.compile(r"[^\n]+|\n")
PARTS = re.compile(r"(?:[^\w\n]|_)*[^\W_]+|(?:[^\w\n]|_)+|\n")


def model_path(path: str | None) -> str:
    """The given path, or the usual file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass(frozen=True)
class SharedFile:
    """The bytes of a vocabulary file (a few MB), for workers that do not have the file."""

    key: str
    data: Broadcast


def shared_file(spark: SparkSession, path: str) -> SharedFile:
    with open(path, "rb") as file:
        data = file.read()
    return SharedFile(f"{path}:{crc32(data)}", spark.sparkContext.broadcast(data))


_KEPT: dict[type, tuple[str, object]] = {}


def in_worker(kind: type, file: SharedFile):
    """``kind(bytes of the file)``, built once per worker process and kept between tasks."""
    key, made = _KEPT.get(kind, ("", None))
    if key != file.key:
        made = kind(file.data.value)
        _KEPT[kind] = (file.key, made)
    return made


class Vocabulary:
    """Pieces with their ids, and the merges that make them."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        self.strings = [self.library.id_to_piece(i) for i in range(size)]
        kinds = (self.library.is_byte, self.library.is_control, self.library.is_unknown, self.library.is_unused)
        self.ids = {p: i for i, p in enumerate(self.strings) if not any(kind(i) for kind in kinds)}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.strings) if self.library.is_byte(i)}
        self.unknown = self.library.unk_id()
        longer = [p for p in self.ids if len(p) > 1]
        #: Texts can be cut before spaces if no piece has a space after another character.
        self.by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in longer)
        #: Pieces that join a letter or digit and the mark after it; they are few.
        self.joining = [p for p in longer if re.search(r"[^\W_][\W_]", p)]

    def word_parts(self, word: str) -> list[str]:
        """A word cut around line breaks and before marks that follow letters: these parts encode alone."""
        return LINES.findall(word) if any(p in word for p in self.joining) else PARTS.findall(word)

    def merge(self, text: str) -> list[str]:
        """The parts of a normalized text after all merges: best score first, then leftmost."""
        parts = list(text)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        scores = self.scores
        waiting = [(-scores[p], i, p) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
        heapq.heapify(waiting)
        while waiting:
            _, i, merged = heapq.heappop(waiting)
            j = after[i] if parts[i] else -1
            if j < 0 or parts[i] + parts[j] != merged:
                continue  # one of the two has been merged since
            parts[i], parts[j] = merged, ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (p := parts[a] + parts[b]) in scores:
                    heapq.heappush(waiting, (-scores[p], a, p))
        return [p for p in parts if p]

    def piece_ids(self, part: str) -> list[int]:
        """The id of a piece; of a character outside the vocabulary, the ids of its bytes."""
        if part in self.ids:
            return [self.ids[part]]
        found = [self.byte_ids.get(b, self.unknown) for b in part.encode("utf-8", "replace")]
        return found if self.byte_ids else [self.unknown]


__all__ = ["MODEL_FILE", "SPACE", "SharedFile", "Vocabulary", "in_worker", "model_path", "shared_file"]
