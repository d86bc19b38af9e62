"""Words of many texts at once, as numpy arrays over an Arrow column.

A batch of texts is one run of UTF-8 bytes with offsets. These helpers find
every word in it and give each word, and each run of words, a 64-bit hash,
without a Python object per word. Memory stays a small multiple of the batch:
the byte-level arithmetic works on slices of 128 kB.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PART_BYTES = 4 << 20
_SLICE = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; A-Z share those of a-z when case is folded."""
    codes = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


class Alphabet:
    """Which bytes separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: np.ndarray, fold_case: bool):
        self.separators = separators
        self.codes = _byte_codes(fold_case)
        self.codes[separators] = 0
        # For bytes.translate: separators become spaces, so split() gives the same words.
        table = np.arange(256, dtype=np.uint8)
        if fold_case:
            table[65:91] += 32
        table[separators] = 32
        self.translation = table.tobytes()


def _white_space() -> np.ndarray:
    found = np.zeros(256, bool)
    found[[0x20, *range(0x09, 0x0E)]] = True
    return found


def _not_alphanumeric() -> np.ndarray:
    """ASCII that is neither a digit nor a lower-case letter; capitals are folded first."""
    found = np.zeros(256, bool)
    found[:128] = True
    found[48:58] = found[97:123] = found[65:91] = False
    return found


# Words end at ASCII white space; everything else belongs to a word.
SPACED = Alphabet(_white_space(), fold_case=False)
SPACED_FOLDED = Alphabet(_white_space(), fold_case=True)
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = Alphabet(_not_alphanumeric(), fold_case=True)


class Words(NamedTuple):
    """All words of a batch: byte ranges, hashes, and each text's first word (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and its offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


# Functions that free what an operator keeps in a Python worker for its next task, once another operator runs there.
kept_between_tasks: list[Callable[[], None]] = []


def in_parts(batches: Iterator[pa.RecordBatch], most_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices whose texts have about most_bytes at most; a longer text is a slice of its own.

    Word arrays take many times the memory of their texts, so they are made for one slice at a time.
    """
    for forget in kept_between_tasks:
        forget()
    for batch in batches:
        offsets, start = text_bytes(batch["text"])[1], 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    _return_memory()


def _return_memory() -> None:
    """Gives memory that a task no longer uses back to the system: its Python worker lives on, beside Spark's own memory."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; equal values stay equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, _SLICE + 1)
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A polynomial hash modulo 2**64 of each word, from running sums over slices of whole words."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + _SLICE, "right")))
        part = data[base : ends[stop - 1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[: len(part)], out=sums[1:])
        begin, end = starts[at:stop] - base, ends[at:stop] - base
        hashes[at:stop] = (sums[end] - sums[begin]) * inverses[begin]
        at = stop
    return mix(hashes)


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet, hashed: bool = True) -> Words:
    """The words of every text; a word never crosses from one text into the next."""
    inside = ~alphabet.separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = _hash_words(data, starts, ends, alphabet.codes) if hashed else np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of size consecutive words, by its first word; runs may cross texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    block, length, factor = hashes, 1, _MULTIPLIER
    # block holds runs of length words; those that the binary form of size names are joined.
    while done < size:
        if size & length:
            total += block[done : done + count] * np.uint64(pow(_MULTIPLIER, done, 1 << 64))
            done += length
        if done < size:
            block = block[:-length] + block[length:] * np.uint64(factor)
            factor = factor * factor % (1 << 64)
            length *= 2
    return mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """The first words of all runs of size words that lie within one text."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(room >= size)


def covered(starts: np.ndarray, size: int | np.ndarray, total: int) -> np.ndarray:
    """Which of total positions lie in any range [start, start + size)."""
    steps = np.bincount(starts, minlength=total + 1)[: total + 1] - np.bincount(starts + size, minlength=total + 1)[: total + 1]
    return np.cumsum(steps[:total]) > 0


def hash_phrase(phrase: str, alphabet: Alphabet) -> np.ndarray:
    """The hashes of a phrase's words."""
    data = np.frombuffer(phrase.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), alphabet).hashes
