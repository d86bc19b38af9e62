"""Remove passages that stand in the corpus more than once.

A passage is a window of 35 consecutive words. Every word in a window that also
starts somewhere else, in the same text or another, is removed.

Grouping every window of the corpus would shuffle more bytes than the texts have.
So a first pass builds a count-min sketch: each partition counts its windows'
anchors in cells, the partial sketches are merged cell by cell, and only one bit
per cell is kept (reached two or not). An anchor is the 18-word run with the
smallest hash in a window; equal windows have equal anchors at equal places, and
neighbouring windows share one, so there are nine times fewer anchors than windows.
A sketch can only overestimate: a window that it counts once is unique. The second
pass groups the other windows exactly, by 96 bits of hash.

A passage that thousands of texts share does not gather in one task: each batch
settles the windows that it holds twice by itself and sends one copy of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.llm.row_keys import with_row_keys
from trafficsentry.llm.words import SPACED, Words, find_words, in_parts, mix, text_bytes, whole_windows, window_hashes

WINDOW_WORDS = 35
# A cell for every so many bytes of text, within these bounds; more cells only mean fewer windows to group.
BYTES_PER_CELL = 8
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 30
SKETCH_ROWS = 2
_BLOCK = 1 << 18
_BYTES_PER_BUCKET = 16 << 20


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each run of size values."""
    length = 1
    while length * 2 <= size:
        values = pick(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(words: Words, whole: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each whole window's anchor hash, and one hash for each place that is an anchor."""
    gram = (window + 1) // 2
    span = window - gram + 1
    if not len(whole):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = window_hashes(words.hashes, gram) | np.uint64(1)
    lowest = _sliding(grams, span, np.minimum)
    mine = lowest[whole]
    # A place is an anchor if one of the whole windows around it has its hash as the smallest.
    padded = np.zeros(len(grams) + span - 1, np.uint64)
    padded[whole + span - 1] = mine
    chosen = _sliding(padded, span, np.maximum) == grams
    return mine, grams[chosen]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(anchors + np.uint64(row + 1)) & np.uint64(cells - 1)


def _count_batches(window: int, cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words = find_words(*text_bytes(batch["text"]), SPACED)
            _, places = _anchors(words, whole_windows(words, window), window)
            rows, blocks, held = [], [], []
            for row in range(SKETCH_ROWS):
                found = np.sort(_cells(places, row, cells))
                # Two of a cell say as much as any larger number.
                third = np.zeros(len(found), bool)
                third[2:] = found[2:] == found[:-2]
                found = found[~third]
                cuts = np.flatnonzero(np.diff(found // np.uint64(_BLOCK))) + 1
                for part in np.split(found, cuts) if len(found) else []:
                    rows.append(row)
                    blocks.append(int(part[0]) // _BLOCK)
                    held.append((part % np.uint64(_BLOCK)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), pa.array(blocks, pa.int64()), pa.array(held, pa.binary())], ["row", "block", "cells"])
    return count


def _merge_block(table: pa.Table) -> pa.Table:
    """The merged sketch of one block of cells: a bit for each, set where the count reached two."""
    counts = np.zeros(_BLOCK, np.uint8)
    for held in table["cells"]:
        cells = np.frombuffer(held.as_buffer(), np.uint32)
        again = np.zeros(len(cells), bool)
        again[1:] = cells[1:] == cells[:-1]
        counts[cells[~again]] = np.minimum(counts[cells[~again]] + 1, 2)
        counts[cells[again]] = 2
    return table.slice(0, 1).select(["row", "block"]).append_column("bits", pa.array([np.packbits(counts == 2).tobytes()], pa.binary()))


def _sketch(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """The merged sketch as packed bits, SKETCH_ROWS by cells / 8; at most 2 x 128 MB by MOST_CELLS."""
    merged = (
        texts.select("text").mapInArrow(_count_batches(window, cells), "row int, block long, cells binary")
        .groupBy("row", "block").applyInArrow(_merge_block, "row int, block long, bits binary"))
    bits = np.zeros((SKETCH_ROWS, max(cells, _BLOCK) // 8), np.uint8)
    for row in merged.toLocalIterator():
        at = row.block * (_BLOCK // 8)
        bits[row.row, at : at + _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _repeated(anchors: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    """Whether the sketch counts each anchor twice or more."""
    found = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        at = _cells(anchors, row, cells)
        found &= (bits[row][(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return found


def _groups(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal (high, low) together, and the group of each entry in it."""
    order = np.lexsort((low, high))
    fresh = np.zeros(len(order), np.int64)
    fresh[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    return order, np.cumsum(fresh)


_SENT = "bucket int, ids binary, starts binary, lengths binary, known binary, high binary, low binary"
_FOUND = "id long, start int, length int"


def _runs(text: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of consecutive windows of one text begin; windows of a run also agree in same."""
    breaks = np.ones(len(start), bool)
    breaks[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    for other in same:
        breaks[1:] |= other[1:] != other[:-1]
    return np.flatnonzero(breaks)


def _candidate_batches(window: int, cells: int, sketch, buckets: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids = batch["id"].to_numpy(zero_copy_only=False)
            words = find_words(*text_bytes(batch["text"]), SPACED)
            whole = whole_windows(words, window)
            anchors, _ = _anchors(words, whole, window)
            maybe = _repeated(anchors, sketch.value, cells)
            whole, anchors = whole[maybe], anchors[maybe]
            if not len(whole):
                continue
            high = window_hashes(words.hashes, window)[whole]
            low = window_hashes(mix(words.hashes + np.uint64(3)), window)[whole].astype(np.uint32)
            text = np.searchsorted(words.first, whole, "right") - 1
            start = whole - words.first[text]
            order, group = _groups(low, high)
            known = np.zeros(len(whole), bool)
            known[order] = np.bincount(group)[group] > 1
            sent = np.zeros(len(whole), bool)
            sent[order[np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1])]] = True
            # Windows of one anchor go to one bucket. What is settled here needs no hashes and is dealt by its text.
            bucket = (mix(anchors) % np.uint64(buckets)).astype(np.int64)
            settled = known & ~sent
            rows = {}
            for part, kept in ((sent, True), (settled, False)):
                t, s, k = text[part], start[part], known[part]
                b = bucket[part] if kept else (mix(ids[t].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                first = _runs(t, s, b, k)
                length = np.diff(np.append(first, len(t)))
                by = np.argsort(b[first], kind="stable")
                per_window = np.repeat(b[first], length)
                h, w = (high[part], low[part]) if kept else (high[:0], low[:0])
                windows = np.argsort(per_window, kind="stable")
                cut_runs = np.searchsorted(b[first][by], np.arange(buckets + 1))
                cut_windows = np.searchsorted(per_window[windows], np.arange(buckets + 1))
                for n in np.flatnonzero(np.diff(cut_runs)):
                    r = by[cut_runs[n] : cut_runs[n + 1]]
                    v = windows[cut_windows[n] : cut_windows[n + 1]] if kept else windows[:0]
                    rows[(kept, n)] = (
                        int(n), ids[t[first[r]]].tobytes(), s[first[r]].astype(np.int32).tobytes(), length[r].astype(np.int32).tobytes(),
                        (k[first[r]].astype(np.uint8) + (0 if kept else 1)).tobytes(), h[v].tobytes(), w[v].tobytes())
            columns = list(zip(*rows.values(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                ["bucket", "ids", "starts", "lengths", "known", "high", "low"])
    return candidates


def _settle_bucket(table: pa.Table) -> pa.Table:
    """The runs of repeated windows in one bucket. known: 0 one copy, 1 one of several in its batch, 2 settled there."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table[name]])

    ids, starts, lengths, known = column("ids", np.int64), column("starts", np.int32), column("lengths", np.int32), column("known", np.uint8)
    open_runs = known < 2
    size = lengths[open_runs].astype(np.int64)
    run = np.repeat(np.flatnonzero(open_runs), size)
    start = starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    order, group = _groups(column("low", np.uint32), column("high", np.uint64))
    repeated = np.zeros(len(run), bool)
    if len(run):
        repeated[order] = np.bincount(group, weights=1 + known[run][order])[group] > 1
    run, start = run[repeated], start[repeated]
    first = _runs(run, start)
    return pa.table({
        "id": np.concatenate([ids[run[first]], ids[~open_runs]]),
        "start": np.concatenate([start[first], starts[~open_runs]]).astype(np.int32),
        "length": np.concatenate([np.diff(np.append(first, len(run))), lengths[~open_runs]]).astype(np.int32),
    })


def _strip_batches(window: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                words = (text.as_py() or b"").split()
                rest, at = [], 0
                for run in sorted((r["start"], r["length"]) for r in runs.as_py() or []):
                    rest += words[at : max(at, run[0])]
                    at = max(at, run[0] + run[1] - 1 + window)
                rest += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_words", "n_removed", "kept"])
    return strip


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the words of its repeated windows.

    Returns one row per input row: the id, n_words, n_removed and kept_text, the
    remaining words joined by one space. Windows are judged on the input, so each
    copy of a repeated passage goes, the first included. Words end at ASCII white
    space and are compared as they are. Null, empty and blank texts have no words
    and give an empty kept_text. Texts shorter than a window lose nothing. A row that
    repeats an id must repeat its text too: both are then removed as copies.
    Rows without an id are documents of their own. Other columns are ignored; an empty table gives an empty result.
    """
    texts = with_row_keys(docs.select(F.col(id_column).alias("own_id"), F.col(text_column).cast("binary").alias("text")), "own_id", "id")
    texts = texts.select("id", F.col("own_id").isNotNull().alias("named"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cells = min(max(1 << (size // BYTES_PER_CELL).bit_length(), LEAST_CELLS), MOST_CELLS)
    buckets = max(64, size // _BYTES_PER_BUCKET)
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(texts, window, cells))
    runs = (
        texts.select("id", "text").mapInArrow(_candidate_batches(window, cells, sketch, buckets), _SENT)
        .groupBy("bucket").applyInArrow(_settle_bucket, _FOUND)
        .groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("runs")))
    return (
        texts.join(runs, "id", "left").withColumn("id", F.when(F.col("named"), F.col("id"))).mapInArrow(_strip_batches(window), "id long, n_words long, n_removed long, kept binary")
        .select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text")))
