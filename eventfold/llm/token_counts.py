"""Token counts without encoding most words.

Before any text is read, every vocabulary string that follows a space is merged on its own;
those that stay whole are proven to be one token wherever they stand as a word. Such words
are only counted. The others are merged when first met, and their counts are kept. Runs of
spaces merge with the word after them, so each run is merged together with that word.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.corpus import map_texts, read_documents
from eventfold.llm.pieces import SPACE, Vocabulary, in_worker, model_path, shared_file

CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
TOKEN_LIMIT = 4096
#: Several spaces and the word after them.
RUNS = re.compile(f"{SPACE}{{2,}}[^{SPACE}]*")


class WordTokens(dict):
    """Number of tokens of each word that follows a space."""

    def __init__(self, model: bytes):
        vocabulary = Vocabulary(model)
        self.whole = {piece[1:]: 1 for piece in vocabulary.ids
                      if piece[0] == SPACE and SPACE not in piece[1:] and vocabulary.merge(piece) == [piece]}
        super().__init__(self.whole)
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if word[:1] == SPACE:
            count = sum(len(self.vocabulary.piece_ids(piece)) for piece in self.vocabulary.merge(word))
        else:
            count = len(self.vocabulary.library.encode(word))  # the library puts the space before it
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
                self.update(self.whole)
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin and end."""
        normal = self.vocabulary.library.normalize(text)
        if not self.vocabulary.by_word or normal[:1] != SPACE:
            return len(self.vocabulary.library.encode(text))
        total = 0
        if SPACE * 2 in normal:
            total = sum(map(self.__getitem__, RUNS.findall(normal)))
            normal = RUNS.sub("", normal)
        return total + (sum(map(self.__getitem__, normal[1:].split(SPACE))) if normal else 0)


def count_tokens(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document; a null or empty text has none."""
    shared = shared_file(documents.sparkSession, model_path(model))

    def counts(texts: list[str]) -> dict[str, pa.Array]:
        counter = in_worker(WordTokens, shared)
        return {"n_bytes": pa.array([len(t) if t.isascii() else len(t.encode("utf-8", "replace")) for t in texts], pa.int64()),
                "n_tokens": pa.array([counter.count(text) for text in texts], pa.int64())}

    return map_texts(documents, counts, "n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT``."""
    counts = count_tokens(read_documents(spark, base_dir), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


__all__ = ["WordTokens", "count_tokens", "document_token_counts"]
