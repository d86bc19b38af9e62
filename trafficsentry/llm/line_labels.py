"""Tell content from boilerplate line by line, and keep documents that are mostly content.

A linear-chain conditional random field scores each line by its shape (symbols,
capitals, digits, length, repetition) and each pair of neighbouring lines by how well
their labels go together; Viterbi decoding picks the best labelling of a document. The
field is trained on a bounded sample of documents with a known quality: lines of good
documents count as content, lines of bad ones as boilerplate.

Plain counts come first: documents with hardly any words, or that repeat themselves too
much, fail whatever their lines look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.llm.words import SPACED, covered, find_words, in_parts, mix, text_bytes, whole_windows, window_hashes

TRAINING_DOCUMENTS = 2000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT = 0.5
REPEAT_WINDOW = 5


def _kind(characters: str) -> np.ndarray:
    found = np.zeros(256, np.int32)
    found[list(characters.encode())] = 1
    return found


_SYMBOLS = _kind("#*$%&|<>")
_MARKS = _kind("!?")
_CAPITALS = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _kind("0123456789")
_VISIBLE = (~SPACED.separators).astype(np.int32)
# Bytes 0x80 to 0xBF continue a character.
_POINTS = _VISIBLE.copy()
_POINTS[0x80:0xC0] = 0
FEATURES = 8


class Field(NamedTuple):
    """Content's score minus boilerplate's: by feature, and for a line whose predecessor has the same label."""

    weights: np.ndarray
    same: float


class Lines(NamedTuple):
    """The lines of a batch of texts: each text's first line, features, words, and repeats of earlier lines."""

    first: np.ndarray
    features: np.ndarray
    words: np.ndarray
    repeats: np.ndarray


def _sums(kind: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kind[data], out=total[1:])
    return total[bounds]


def describe_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray, texts: list[bytes]) -> Lines:
    """Lines end at line feeds; a text of n line feeds has n + 1 lines."""
    feeds = np.flatnonzero(data == 10)
    inner = np.searchsorted(feeds, offsets)
    first = inner + np.arange(len(offsets))
    begins = np.empty(first[-1], np.int64)
    begins[first[:-1]] = offsets[:-1]
    begins[np.arange(len(feeds)) + np.searchsorted(offsets[1:], feeds, "right") + 1] = feeds + 1
    ends = np.empty_like(begins)
    ends[:-1] = begins[1:]
    ends[first[1:] - 1] = offsets[1:]
    repeats = np.zeros(len(begins), bool)
    at = 0
    for text in texts:
        seen = set()
        for line in text.split(b"\n"):
            if line in seen:
                repeats[at] = True
            else:
                seen.add(line)
            at += 1
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, begins)
    repeats &= words > 0
    count = {k: _sums(v, data, ends) - _sums(v, data, begins) for k, v in
             {"symbols": _SYMBOLS, "marks": _MARKS, "capitals": _CAPITALS, "digits": _DIGITS, "visible": _VISIBLE}.items()}
    size = np.maximum(count["visible"], 1)
    features = np.stack([
        np.ones(len(begins)),
        np.minimum(10 * count["symbols"] / size, 1), np.minimum(20 * count["marks"] / size, 1),
        np.minimum(2 * count["capitals"] / size, 1), np.minimum(5 * count["digits"] / size, 1),
        words < 3, np.minimum(size / np.maximum(words, 1) / 20, 1), repeats,
    ], axis=1)
    return Lines(first, features, words, repeats)


def fit_field(documents: list[tuple[np.ndarray, bool]], rounds: int = 300, rate: float = 0.5) -> Field:
    """Trains on (line features, is content) per document by gradient ascent on the labellings' likelihood.

    All lines of a training document share its label. With one class only, or no
    documents, every line is content.
    """
    if len({good for _, good in documents}) < 2:
        return Field(np.array([1.0] + [0.0] * (FEATURES - 1)), 0.0)
    features = np.concatenate([f for f, _ in documents])
    gold = np.repeat([1.0 if good else 0.0 for _, good in documents], [len(f) for f, _ in documents])
    # Both classes weigh the same, however rare bad documents are.
    share = np.where(gold > 0, 0.5 / max(gold.sum(), 1), 0.5 / max((1 - gold).sum(), 1))
    lengths = np.array([len(f) for f, _ in documents])
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    steps = [starts[order[: np.searchsorted(-lengths[order], -t)]] + t for t in range(lengths.max())]
    weights, same = np.zeros(features.shape[1]), 0.0
    for _ in range(rounds):
        score = features @ weights
        forward, backward = np.zeros((len(score), 2)), np.zeros((len(score), 2))
        emit = np.stack([np.zeros(len(score)), score], axis=1)
        for t, at in enumerate(steps):
            if t:
                ahead = forward[at - 1]
                forward[at] = np.logaddexp(ahead + same, ahead[:, ::-1])
            forward[at] += emit[at]
        for t in range(len(steps) - 1, 0, -1):
            behind = backward[steps[t]] + emit[steps[t]]
            backward[steps[t] - 1] = np.logaddexp(behind + same, behind[:, ::-1])
        both = forward + backward
        chance = 1 / (1 + np.exp(both[:, 0] - both[:, 1]))
        follows = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, np.int64)
        joint = forward[follows - 1] + emit[follows] + backward[follows] + same
        norm = np.logaddexp(both[follows, 0], both[follows, 1])
        agree = np.exp(joint - norm[:, None]).sum(axis=1)
        weights += rate * (features.T @ (share * (gold - chance)) - 1e-3 * weights)
        same += rate * (float((share[follows] * (1 - agree)).sum()) - 1e-1 * same)
    return Field(weights, same)


def label_lines(scores: np.ndarray, same: float) -> np.ndarray:
    """Viterbi: which lines of one document are content."""
    good, bad, back = 0.0, 0.0, []
    for score in scores.tolist():
        stay_good, stay_bad = good + same >= bad, bad + same >= good
        good, bad = (good + same if stay_good else bad) + score, bad + same if stay_bad else good
        back.append((stay_good, stay_bad))
    labels = np.zeros(len(back), bool)
    content = good >= bad
    for at in range(len(back) - 1, -1, -1):
        labels[at] = content
        content = content == back[at][0 if content else 1]
    return labels


def _describe(batch: pa.RecordBatch) -> tuple:
    data, offsets = text_bytes(batch["text"])
    words = find_words(data, offsets, SPACED)
    texts = [t.as_py() or b"" for t in batch["text"]]
    return data, offsets, words, describe_lines(data, offsets, words.starts, texts)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        lines = _describe(batch)[3]
        packed = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.first, lines.first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch["good"], pa.array(packed, pa.binary())], ["good", "features"])


def train_field(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Field:
    """Trains on up to so many labelled documents, the first in order of a hash of their ids."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") > 0).alias("good")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "good").mapInArrow(_feature_batches, "good boolean, features binary").collect()
    return fit_field([(np.frombuffer(r.features, np.float32).reshape(-1, FEATURES), r.good) for r in sorted(rows)])


def _judge_batches(field: Field):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets, words, lines = _describe(batch)
            whole = whole_windows(words, REPEAT_WINDOW)
            text = words.text_of_word()
            keys = mix(window_hashes(words.hashes, REPEAT_WINDOW)[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(keys)
            again = np.zeros(len(keys), bool)
            equal = keys[order][1:] == keys[order][:-1]
            again[order[1:]] = equal
            again[order[:-1]] |= equal
            repeated = covered(whole[again], REPEAT_WINDOW, len(words.starts))
            scores = lines.features @ field.weights
            shares = []
            for a, b in zip(lines.first.tolist(), lines.first[1:].tolist(), strict=False):
                size = lines.words[a:b]
                shares.append(float(size[label_lines(scores[a:b], field.same)].sum() / max(size.sum(), 1)))
            points, symbols = (np.diff(_sums(kind, data, offsets)) for kind in (_POINTS, _SYMBOLS))
            repeats, repeated_words = (
                np.diff(np.concatenate([[0], np.cumsum(flags)])[first]) for flags, first in ((lines.repeats, lines.first), (repeated, words.first)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(v.astype(np.int64)) for v in (
                    words.counts, points, symbols, repeats, repeated_words)),
                 pa.array(shares, pa.float64())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])
    return judge


def judge_documents(docs: DataFrame, field: Field, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Counts and a verdict for every document.

    Returns one row per input row: doc_id, n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in five-word windows that the text holds twice), content_share (of words, in
    lines labelled content), base_failed and kept. Null and empty texts have no words and
    fail. Other columns are ignored; an empty table gives an empty result.
    """
    found = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _judge_batches(field),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content))
