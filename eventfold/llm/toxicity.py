"""Toxicity scores from averaged subword vectors.

A word is the bag of its character n-grams, each with a small vector; a document is the
mean of its words; a linear softmax turns that mean into a probability. Vectors and softmax
are trained together, in numpy, on a bounded sample of labelled documents. A misspelt
insult shares most n-grams with the insult and so gets much the same vector.

The model is linear once trained: each word adds one number to its document, so scoring
looks words up in a table that each worker fills as it meets new words.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.corpus import held_out, labelled_sample, map_texts, read_documents

BUCKETS = 1 << 16
SAMPLE_PER_CLASS = 4000
MAX_TRAIN_CHARS = 50_000
REJECT_FROM = 0.7
CACHED_WORDS = 500_000
TRAIN_WORDS = 100_000  # held at once while the sample is read
#: Each document is averaged with so many neutral words, or one odd word would decide a short text.
NEUTRAL_WORDS = 20
EDGES = re.compile(r"^\W+|\W+$")


def subwords(word: str) -> list[int]:
    """Bucket ids of the character 3- to 5-grams of a word with its ends marked, and of the whole word."""
    marked = f"<{EDGES.sub('', word)}>"
    grams = [marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [crc32(g.encode("utf-8", "replace")) % BUCKETS for g in (*grams, marked + "=")]


@dataclass
class Model:
    """What a word's n-grams add to a document's score, and the constant part."""

    weights: np.ndarray
    bias: float


class WordWeights(dict):
    """Each word's share in the score, worked out when the word is first met."""

    def __init__(self, model: Model):
        super().__init__()
        self.weights = model.weights.tolist()
        self.bias = model.bias

    def __missing__(self, word: str) -> float:
        ids = subwords(word)
        value = sum(map(self.weights.__getitem__, ids)) / len(ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse documents: n-gram ids, their weights in the document's mean, and row starts."""
    ids, weights, starts, known = [], [], [0], {}
    for text in texts:
        words = Counter(text.lower().split())
        for word in words:
            if word not in known:
                known[word] = np.array(subwords(word), np.int32)
        grams = [known[word] for word in words]
        if len(known) > TRAIN_WORDS:
            known.clear()
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        part = np.fromiter(words.values(), np.float64, len(words)) / sizes / (words.total() + NEUTRAL_WORDS)
        bag, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        ids.append(bag)
        weights.append(np.bincount(inverse, np.repeat(part, sizes)).astype(np.float32))
        starts.append(starts[-1] + len(bag))
    return np.concatenate(ids), np.concatenate(weights), np.array(starts)


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return math.log(share / (1 - share))


def train(sample: list[tuple[str, int]], toxic_share: float | None = None, dims: int = 8, epochs: int = 8, rate: float = 0.5,
          batch: int = 64, seed: int = 7) -> Model:
    """Vectors and softmax fitted together by Adagrad; without both labels every score is near 0.

    ``toxic_share`` is the share of toxic documents outside the sample, where classes are balanced.
    """
    sample = [(text, y) for text, y in sample if text.strip()]
    if len({y for _, y in sample}) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -20.0)
    rng = np.random.default_rng(seed)
    ids, weights, starts = _bags([text for text, _ in sample])
    labels = np.array([y for _, y in sample], np.float32)
    vectors = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dims, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_v, seen_w, seen_b = np.full(BUCKETS, 1e-8, np.float32), np.full((dims, 2), 1e-8), np.full(2, 1e-8)
    scale = 100.0  # a few insults among hundreds of words must move the mean
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // batch)):
            spans = [np.arange(starts[i], starts[i + 1]) for i in some]
            at = np.concatenate(spans)
            cut = np.cumsum([0, *map(len, spans)])[:-1]
            g, w = ids[at], weights[at, None] * scale
            mean = np.add.reduceat(vectors[g] * w, cut, axis=0)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(some)), labels[some].astype(int)] -= 1
            p /= len(some)
            back = np.repeat(p @ softmax.T, [len(s) for s in spans], axis=0) * w
            grad_w, grad_b = mean.T @ p, p.sum(0)
            touched, inverse = np.unique(g, return_inverse=True)
            grad = np.stack([np.bincount(inverse, back[:, d], len(touched)) for d in range(dims)], 1)
            seen_v[touched] += (grad ** 2).mean(1)
            vectors[touched] -= rate * grad / np.sqrt(seen_v[touched])[:, None]
            seen_w += grad_w ** 2
            softmax -= (rate * 0.1 * grad_w / np.sqrt(seen_w)).astype(np.float32)
            seen_b += grad_b ** 2
            bias -= (rate * 0.1 * grad_b / np.sqrt(seen_b)).astype(np.float32)
    way = (softmax[:, 1] - softmax[:, 0]) * scale
    shift = _log_odds(toxic_share) - _log_odds(float(labels.mean())) if toxic_share else 0.0
    return Model((vectors @ way).astype(np.float32), float(bias[1] - bias[0]) + shift)


def score_text(text: str, words: WordWeights) -> float:
    """Probability of being toxic; a text without words has the constant part alone."""
    found = text.lower().split()
    logit = words.bias + sum(map(words.__getitem__, found)) / (len(found) + NEUTRAL_WORDS)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """The model for these documents, from labelled ones that are not held out."""
    shares = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).agg(F.avg("toxic")).first()
    return train(labelled_sample(documents, labels, "toxic", SAMPLE_PER_CLASS, MAX_TRAIN_CHARS), shares[0])


#: One table of word weights per worker process, kept between tasks for the newest model.
_WORKER_WORDS: dict[str, WordWeights] = {}


def _worker_words(model: Model) -> WordWeights:
    key = f"{model.bias!r}:{crc32(model.weights.tobytes())}"
    if key not in _WORKER_WORDS:
        _WORKER_WORDS.clear()
        _WORKER_WORDS[key] = WordWeights(model)
    return _WORKER_WORDS[key]


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` of every document, repeated rows included."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    def scores(texts: list[str]) -> dict[str, list]:
        words = _worker_words(shared.value)
        found = [score_text(text, words) for text in texts]
        return {"score": found, "predicted": pa.array([int(x >= REJECT_FROM) for x in found], pa.int32())}

    return map_texts(documents, scores, "score double, predicted int")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents scored under the limit, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    # Numbered names on the way, since Spark cannot pass on a column with a dot in its name.
    numbered, text = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))]), documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_words(shared.value)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            yield batch.filter(pa.array([score_text(t or "", words) < REJECT_FROM for t in texts], pa.bool_()))

    return numbered.mapInArrow(clean, numbered.schema).toDF(*documents.columns)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document of the corpus: ``doc_id, held_out, score, predicted``."""
    documents = read_documents(spark, base_dir)
    model = fit(documents, spark.read.parquet(os.path.join(base_dir, "labels.parquet")))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


__all__ = ["Model", "fit", "score", "score_text", "subwords", "toxicity_scores", "train", "without_toxic"]
