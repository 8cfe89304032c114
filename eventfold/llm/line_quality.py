"""Document quality from a conditional random field over lines.

Each line is good or bad. What speaks for either are its letters, marks, word lengths and
repetitions, and those of the lines before and after; a chain of transitions ties
neighbouring labels together. The forward-backward algorithm gives each line's probability
of being good, and a document's score is their mean, weighted by line length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventfold.llm.corpus import held_out, labelled_sample, map_texts, read_documents

SAMPLE_PER_CLASS = 2000
MAX_TRAIN_CHARS = 20_000
GOOD_FROM = 0.5
#: Documents are measured together up to so many bytes, which bounds the arrays in memory.
BYTES_AT_ONCE = 1 << 20

_MARKS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
          "symbol": b"#$%&*<>=@\\^_`{}~+/[]", "bar": b"|", "shout": b"!?", "stop": b".,;:"}
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_IS = {name: np.isin(np.arange(256), list(marks)) for name, marks in _MARKS.items()}
_PLACES = np.random.default_rng(3).integers(1, 1 << 62, 256, dtype=np.int64) | 1


@dataclass
class Lines:
    """Lines of several documents: features, lengths, and where each document starts and ends."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def measure(texts: list[bytes]) -> Lines:
    """Features of all lines; an empty text is one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    last = np.flatnonzero(data == 10)
    first = np.concatenate([[0], last[:-1] + 1])
    size = (last - first).astype(np.float64)

    def per_line(marked: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marked, first, dtype=np.int64).astype(np.float64)

    space = _SPACE[data]
    begins = ~space & np.concatenate([[True], space[:-1]])
    counts = {name: per_line(table[data]) for name, table in _IS.items()}
    words, spaces = per_line(begins), per_line(space) - 1
    # A word's hash adds up its bytes, each times a number for its place; equal neighbours are repeats.
    at = np.flatnonzero(begins)
    again = np.zeros(len(data), bool)
    if len(at):
        place = np.arange(len(data)) - at[np.maximum(np.cumsum(begins) - 1, 0)]
        hashes = np.add.reduceat(np.where(space, 0, data.astype(np.int64) + 1) * _PLACES[place & 255], at)
        again[at[1:]] = hashes[1:] == hashes[:-1]
    solid = np.maximum(size - spaces, 1)
    letters = np.maximum(counts["upper"] + counts["lower"], 1)
    own = np.stack([
        counts["upper"] / letters, counts["digit"] / solid, counts["symbol"] / solid, counts["bar"] / solid,
        counts["shout"] / solid, counts["stop"] / solid, per_line(again) / np.maximum(words, 1),
        np.minimum(solid / np.maximum(words, 1) / 10, 3), np.log1p(size) / 8, words < 3], 1)
    lines = np.array([text.count(b"\n") + 1 for text in texts])
    ends = np.cumsum(lines)
    starts = ends - lines
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[starts], after[ends - 1] = 0, 0
    return Lines(np.hstack([own, before, after, np.ones((len(own), 1))]), size + 1, starts, ends)


@dataclass
class Model:
    """Weights of the features for a good line, and the scores of label changes."""

    weights: np.ndarray
    moves: np.ndarray


def forward_backward(model: Model, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being bad or good, and the expected moves into each line.

    All documents take each step together, longest first, so the steps are as many as the
    longest has lines.
    """
    logits = np.clip(lines.features @ model.weights, -30, 30)
    fit = np.stack([1 / (1 + np.exp(logits)), 1 / (1 + np.exp(-logits))], 1)
    moves = np.exp(model.moves)
    counts = lines.ends - lines.starts
    order = np.argsort(-counts, kind="stable")
    starts, ends, counts = lines.starts[order], lines.ends[order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), side="right") if len(counts) else []
    ahead, behind = fit.copy(), np.ones_like(fit)
    for step, n in enumerate(active):
        at = starts[:n] + step
        if step:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for step, n in enumerate(active[1:], 1):
        at = ends[:n] - 1 - step
        behind[at] = (behind[at + 1] * fit[at + 1]) @ moves.T
        behind[at] /= behind[at].sum(1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    inner = np.ones(len(fit), bool)
    inner[lines.starts] = False
    into = np.flatnonzero(inner)
    pairs = np.zeros((len(fit), 2, 2))
    pairs[into] = ahead[into - 1][:, :, None] * moves * (behind[into] * fit[into])[:, None, :]
    pairs[into] /= pairs[into].sum((1, 2), keepdims=True)
    return chance, pairs


def train(sample: list[tuple[str, int]], epochs: int = 150, rate: float = 0.1, shrink: float = 1e-4) -> Model:
    """Maximum likelihood by Adam, each document counting alike; its label holds for all its lines."""
    lines = measure([text.encode("utf-8", "replace") for text, _ in sample] or [b""])
    size = lines.features.shape[1]
    if len({y for _, y in sample}) < 2:
        return Model(np.eye(size)[-1] * 5, np.zeros((2, 2)))
    labels = np.array([y for _, y in sample])
    counts = lines.ends - lines.starts
    share = np.repeat(1 / counts / len(labels), counts)
    truth = np.repeat(labels, counts)
    stay = np.repeat(np.eye(2)[labels][:, :, None] * np.eye(2)[labels][:, None, :], counts, axis=0)
    stay[lines.starts] = 0
    values, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for epoch in range(1, epochs + 1):
        model = Model(values[:size], values[size:].reshape(2, 2))
        chance, pairs = forward_backward(model, lines)
        slope = np.concatenate([lines.features.T @ (share * (truth - chance[:, 1])),
                                ((stay - pairs) * share[:, None, None]).sum(0).ravel()]) - shrink * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(spread / (1 - 0.99 ** epoch)) + 1e-8)
    return Model(values[:size], values[size:].reshape(2, 2))


def _parts(texts: list[str]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def score_texts(texts: list[str], model: Model) -> np.ndarray:
    """Length-weighted mean probability of good lines, per text."""
    scores = []
    for part in _parts(texts):
        lines = measure(part)
        good = forward_backward(model, lines)[0][:, 1]
        scores.append(np.add.reduceat(good * lines.sizes, lines.starts) / np.add.reduceat(lines.sizes, lines.starts))
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` of every document."""
    def scores(texts: list[str]) -> dict[str, np.ndarray]:
        found = score_texts(texts, model)
        return {"score": found, "predicted": (found >= GOOD_FROM).astype(np.int32)}

    return map_texts(documents, scores, "score double, predicted int")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document of the corpus with a model of its labelled part."""
    documents = read_documents(spark, base_dir)
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet"))
    model = train(labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS, MAX_TRAIN_CHARS))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


__all__ = ["Model", "forward_backward", "measure", "quality_scores", "score", "score_texts", "train"]
