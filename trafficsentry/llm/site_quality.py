"""Classify documents by their text and by the site that they come from.

A logistic model reads each document's text: which telling words it holds and how its
characters are mixed. A site with many poor documents makes a doubtful one more likely
to be poor, but a site with three documents says little. So each site's share of good
documents is an empirical Bayes estimate: the site's mean is shrunk towards the share of
all documents, and the mean of a section of the site (its path, or here a language)
towards the site's, by as much as few documents leave open. The strength of the prior
comes from how much sites differ.

Site statistics are grouped aggregates, so a site with a third of all documents is
summed where its documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficsentry.llm.words import ALPHANUMERIC, SPACED, find_words, in_parts, text_bytes
from trafficsentry.session import materialize

TRAINING_DOCUMENTS = 6000
# At most so many words, each so many standard deviations more or less frequent in bad documents than chance gives.
TELLING_WORDS = 400
LEAST_DEVIATION = 4.0
_SHAPES = 6


class TextModel(NamedTuple):
    """Telling words by hash in ascending order, and weights: one for each word, then the shapes, then a constant."""

    terms: np.ndarray
    weights: np.ndarray


def _class(first: int, last: int) -> np.ndarray:
    found = np.zeros(256, np.int64)
    found[first : last + 1] = 1
    return found


_KINDS = [_class(65, 90), _class(48, 57), _class(33, 47) + _class(58, 64) + _class(91, 96) + _class(123, 126), (~SPACED.separators).astype(np.int64)]


def _shapes(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of capitals, digits and punctuation, mean word length, length, and share of words equal to the last."""
    sums = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) for kind in _KINDS]
    visible, words = np.maximum(sums[3], 1), np.maximum(np.diff(first), 1)
    same = np.zeros(len(hashes) + 1, np.int64)
    same[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    return np.stack([
        np.minimum(3 * sums[0] / visible, 1), np.minimum(3 * sums[1] / visible, 1), np.minimum(3 * sums[2] / visible, 1),
        np.minimum(visible / words / 20, 1), np.minimum(np.log1p(words) / 10, 1), np.minimum(5 * np.diff(same[first]) / words, 1)], axis=1)


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        data, offsets = text_bytes(batch["text"])
        words = find_words(data, offsets, ALPHANUMERIC)
        shapes = _shapes(data, offsets, words.hashes, words.first)
        terms = [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [batch["good"], pa.array(terms, pa.binary()), pa.array([s.tobytes() for s in shapes], pa.binary())], ["good", "terms", "shapes"])


def fit_text_model(documents: list[tuple[np.ndarray, np.ndarray, bool]], telling_words: int = TELLING_WORDS, rounds: int = 400) -> TextModel:
    """Trains on (distinct word hashes, shapes, is good). With one class only, every document is as likely good as that class says."""
    good = np.array([g for *_, g in documents], float)
    if len(set(good.tolist())) < 2:
        constant = 4.0 if not len(good) or good[0] else -4.0
        return TextModel(np.zeros(0, np.uint64), np.array([0.0] * _SHAPES + [constant]))
    terms, place = np.unique(np.concatenate([t for t, *_ in documents]), return_inverse=True)
    row = np.repeat(np.arange(len(documents)), [len(t) for t, *_ in documents])
    # How far a word's count among bad documents is from what its count in all would give, in standard deviations.
    seen, bad = np.bincount(place), np.bincount(place, weights=1 - good[row])
    rate = 1 - good.mean()
    telling = np.abs(bad - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    chosen = np.argsort(-telling, kind="stable")[:telling_words]
    chosen = np.sort(chosen[telling[chosen] >= LEAST_DEVIATION])
    at = np.full(len(terms), -1)
    at[chosen] = np.arange(len(chosen))
    held = at[place] >= 0
    table = np.zeros((len(documents), len(chosen) + _SHAPES + 1))
    table[row[held], at[place][held]] = 1
    table[:, len(chosen) : -1] = np.stack([s for _, s, _ in documents])
    table[:, -1] = 1
    weights, speed = np.zeros(table.shape[1]), np.zeros(table.shape[1])
    for _ in range(rounds):
        slope = table.T @ (good - 1 / (1 + np.exp(-table @ weights))) / len(good) - 1e-4 * weights
        speed += slope**2
        weights += 0.3 * slope / np.sqrt(speed + 1e-12)
    return TextModel(terms[chosen], weights)


def train_text_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> TextModel:
    """Trains on up to so many labelled documents, the first in order of a hash of their ids. Good means quality and not toxic."""
    good = (F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", good.alias("good")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "good").mapInArrow(_sample_batches, "good boolean, terms binary, shapes binary").collect()
    return fit_text_model([(np.frombuffer(r.terms, np.uint64), np.frombuffer(r.shapes), r.good) for r in sorted(rows)])


def _score_batches(model: TextModel, carry: bool):
    table = np.zeros(1 << 16, bool)
    table[(model.terms >> np.uint64(48)).astype(np.int64)] = True

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets, ALPHANUMERIC)
            total = np.column_stack([_shapes(data, offsets, words.hashes, words.first), np.ones(len(batch))]) @ model.weights[len(model.terms) :]
            if len(model.terms):
                likely = np.flatnonzero(table[(words.hashes >> np.uint64(48)).astype(np.int64)])
                at = np.minimum(np.searchsorted(model.terms, words.hashes[likely]), len(model.terms) - 1)
                held = model.terms[at] == words.hashes[likely]
                text = np.searchsorted(words.first, likely[held], "right") - 1
                once = np.unique(text * len(model.terms) + at[held])
                total += np.bincount(once // len(model.terms), weights=model.weights[once % len(model.terms)], minlength=len(batch))
            names = [name for name in batch.schema.names if carry or name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(total)], [*names, "evidence"])
    return score


def _logit(chance):
    return F.log(chance / (1 - chance))


def _rated(docs: DataFrame, model: TextModel, site: str, section: str, carried: list[Column]) -> DataFrame:
    """Rows of docs with site, section, carried columns, evidence, site_rate, section_rate and chance."""
    names = [F.coalesce(F.col(name).cast("string"), F.lit("\0")).alias(alias) for name, alias in ((site, "site"), (section, "section"))]
    given = docs.select(*carried, *names, F.col("text").cast("binary").alias("text"))
    carry = "document" in given.columns
    fields = StructType([field for field in given.schema if carry or field.name != "text"]).add("evidence", "double")
    scored = materialize(given.mapInArrow(_score_batches(model, carry), fields), "text-scores")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = materialize(scored.groupBy("site", "section").agg(F.sum(chance).alias("good"), F.count(F.lit(1)).alias("n")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    good, n = sites.agg(F.coalesce(F.sum("site_good"), F.lit(0.0)), F.coalesce(F.sum("site_n"), F.lit(0))).first()
    rate = min(max((good + 1) / (n + 2), 1e-3), 1 - 1e-3)
    # Sites that differ by more than chance weaken the prior; the prior counts as this many documents.
    spread = sites.agg(F.sum(F.col("site_n") * (F.col("site_good") / F.col("site_n") - rate) ** 2)).first()[0] or 0.0
    prior = min(max(rate * (1 - rate) / max(spread / max(n, 1), 1e-9), 10.0), 1000.0)
    rates = (
        sections.join(sites, "site")
        .withColumn("site_rate", (F.col("site_good") + prior * rate) / (F.col("site_n") + prior))
        .withColumn("section_rate", (F.col("good") + prior * F.col("site_rate")) / (F.col("n") + prior))
        .select("site", "section", "site_rate", "section_rate"))
    return (
        scored.join(materialize(rates, "site-rates"), ["site", "section"])
        .withColumn("chance", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_rate")) - float(np.log(rate / (1 - rate))))))))


def classify_documents(docs: DataFrame, model: TextModel, site: str = "source", section: str = "lang", least_chance: float = 0.5) -> DataFrame:
    """Every document's chance to be good, by its text and its site.

    Returns one row per input row: doc_id, evidence (log odds of the text alone),
    site_rate and section_rate (shrunk shares of good documents), chance and kept (it
    reaches least_chance). Null sites and sections are groups of their own. Null and
    empty texts are judged by their shape, as texts of no words. Other columns are
    ignored; an empty table gives an empty result.
    """
    return _rated(docs, model, site, section, [F.col("doc_id").cast("bigint").alias("doc_id")]).select(
        "doc_id", "evidence", "site_rate", "section_rate", "chance", (F.col("chance") >= least_chance).alias("kept"))


def good_documents(docs: DataFrame, model: TextModel, site: str = "source", section: str = "lang", least_chance: float = 0.5) -> DataFrame:
    """The rows of docs that classify_documents would keep, with all their columns.

    Each row carries its verdict along, so texts aren't shuffled and rows without an id, or with the same one, are judged apart.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    rated = _rated(docs, model, site, section, [F.struct(*others).alias("document")]).where(F.col("chance") >= least_chance)
    return rated.select(*[F.col("text").cast("string").alias(name) if name == "text" else F.col("document")[name].alias(name) for name in docs.columns])
