"""Find licence notices in documents, also with a few characters changed.

A notice with at most k edits, cut into k + 1 pieces, keeps at least one piece
unchanged (pigeonhole). One exact search for the pieces of all notices finds the few
places worth a closer look; there the regex library's bounded-error matching confirms the
notice, counts its edits and gives its span. Where notices overlap, such as those of two
versions of a licence, the closest one counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.llm.words import ALPHANUMERIC, find_words, hash_phrase, in_parts, text_bytes

# Phrases whose words must stand exactly, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Short notices in words of letters and digits, and their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("spdx license identifier mit", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("spdx license identifier apache 2 0", "apache-2"),
    ("apache license version 1 1", "apache-1"),
    ("gnu general public license", "gpl"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("spdx license identifier gpl 2 0", "gpl-2"),
    ("spdx license identifier gpl 3 0", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("spdx license identifier bsd 3 clause", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("mozilla public license version 2 0", "mpl-2"),
    ("mozilla public license v 2 0", "mpl-2"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("boost software license version 1 0", "boost"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("licensed under cc by", "cc-by"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("licensed under cc by nd", "cc-by-nd"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("creative commons attribution license", "cc-by"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("creative commons attribution noderivatives", "cc-by-nd"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("cc0 1 0 universal", "cc0"),
    ("all rights reserved", "all-rights-reserved"),
)
# One edit for every so many characters of a notice.
CHARACTERS_PER_EDIT = 10


class _Notice(NamedTuple):
    label: str
    edits: int
    size: int
    pattern: regex.Pattern


class _Span(NamedTuple):
    start: int
    end: int
    edits: int
    notice: _Notice


@lru_cache(maxsize=8)
def _prepared(notices: tuple[tuple[str, str], ...], per_edit: int) -> tuple[list[_Notice], ahocorasick.Automaton]:
    """The notices, and a search for all their pieces at once that gives (notice, length up to the piece's end) for each."""
    prepared, pieces = [], {}
    for number, (text, label) in enumerate(notices):
        edits = len(text) // per_edit
        cuts = np.linspace(0, len(text), edits + 2).astype(int).tolist()
        for begin, end in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(text[begin:end], []).append((number, end))
        pattern = regex.compile(rb"(?be)\b(?:%b){e<=%d}\b" % (regex.escape(text.encode()), edits))
        prepared.append(_Notice(label, edits, len(text), pattern))
    search = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        search.add_word(piece, owners)
    if pieces:
        search.make_automaton()
    return prepared, search


def _closest(spans: list[_Span]) -> list[_Span]:
    """Of spans that overlap, the one with the fewest edits, then the longest; in the order of the text."""
    kept: list[_Span] = []
    for span in sorted(spans, key=lambda s: (s.edits, s.start - s.end, s.start)):
        at = bisect_left(kept, span.start, key=lambda s: s.start)
        if (at == 0 or kept[at - 1].end <= span.start) and (at == len(kept) or span.end <= kept[at].start):
            kept.insert(at, span)
    return kept


def _matches(text: bytes, notices: list[_Notice], search: ahocorasick.Automaton) -> list[_Span]:
    """The places of notices in text, whose words are split by single spaces."""
    places: dict[int, set[int]] = {}
    if notices:
        # In this encoding each byte is one character, so places in both are the same.
        for last, owners in search.iter(text.decode("latin-1")):
            for number, end in owners:
                places.setdefault(number, set()).add(last + 1 - end)
    found = []
    for number, starts in places.items():
        notice, covered = notices[number], -1
        for place in sorted(starts):
            if place + notice.edits < covered:
                continue
            low = max(0, place - notice.edits - 1)
            match = notice.pattern.search(text, low, min(len(text), place + notice.size + notice.edits + 1))
            if match and match.start() >= covered:
                found.append(_Span(match.start(), match.end(), sum(match.fuzzy_counts), notice))
                covered = match.end()
    return _closest(found)


_SPAN = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "edits": pa.int32(), "score": pa.float64()})


def _scan_batches(phrases: tuple, notices: tuple, per_edit: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared, search = _prepared(notices, per_edit)
        hashed = [(hash_phrase(text, ALPHANUMERIC), label) for text, label in phrases]
        for batch in in_parts(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets, ALPHANUMERIC)
            exact: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in hashed:
                at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                for step, word in enumerate(phrase):
                    at = at[words.hashes[at + step] == word]
                text = np.searchsorted(words.first, at, "right") - 1
                inside = at + len(phrase) <= words.first[text + 1]
                for t, place in zip(text[inside].tolist(), (at - words.first[text])[inside].tolist(), strict=True):
                    exact.setdefault(t, []).append((place, label))
            places, spans = [], []
            for n, text in enumerate(batch["text"]):
                places.append([{"label": label, "first_word": place} for place, label in sorted(exact.get(n, []))])
                text = b" ".join((text.as_py() or b"").translate(ALPHANUMERIC.translation).split())
                spans.append([
                    {"label": span.notice.label, "first_word": text.count(b" ", 0, span.start), "last_word": text.count(b" ", 0, span.end),
                     "edits": span.edits, "score": 1 - span.edits / span.notice.size}
                    for span in _matches(text, prepared, search)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(words.counts),
                 pa.array(places, pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64()}))), pa.array(spans, pa.list_(_SPAN))],
                ["id", "n_words", "places", "notices"])
    return scan


def find_notices(
    docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES,
    characters_per_edit: int = CHARACTERS_PER_EDIT, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's exact phrases and near-exact notices.

    Returns one row per input row: the id, n_words, places (label, first_word) of the
    phrases and notices (label, first_word, last_word, edits, score), both in the order
    of the text; notices do not overlap each other. Words are runs of ASCII letters and digits, capitals folded, and of
    characters beyond ASCII. score is the unedited share of a notice. Null and empty
    texts have no words and find nothing. Other columns are ignored; an empty table
    gives an empty result.
    """
    return (
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
        .mapInArrow(
            _scan_batches(phrases, notices, characters_per_edit),
            "id long, n_words long, places array<struct<label:string,first_word:long>>, "
            "notices array<struct<label:string,first_word:long,last_word:long,edits:int,score:double>>")
        .withColumnRenamed("id", id_column))


def notice_labels(docs: DataFrame) -> DataFrame:
    """One line per document: doc_id, n_words, n_base (places of exact phrases), first_word and last_word
    (the first and last of them), base_labels, labels (notices' too) and score (of the best match)."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    exact, near = F.col("places.label"), F.col("notices.label")
    best = F.coalesce(F.array_max("notices.score"), F.lit(0.0))
    return find_notices(docs).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"), F.array_max("places.first_word").alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.concat(exact, near)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))
