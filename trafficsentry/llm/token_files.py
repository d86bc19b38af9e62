"""Write documents as token ids in Arrow files of equal-length sequences, and read them back.

Documents are sorted by id and their tokens, each document closed by an end id, run on
through sequences of a fixed length. A file is in Arrow's random-access format with

- tokens: fixed-size list of the ids, in the smallest unsigned type that holds the vocabulary
- mask: fixed-size list of bits, false where the last sequence of a file is padded
- ends: fixed-size list of bits, true at each document's last id
- doc_ids: the documents that end in the sequence

Fixed-size lists lie end to end, so any sequence of a memory-mapped file is a slice
without a copy. Each task writes a file of its own under a fresh name and reports it;
only reported files count, so a repeated task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficsentry.llm.words import kept_between_tasks
from trafficsentry.session import checkpoint_folder, materialize

SEQUENCE_LENGTH = 2048
END_ID = 2
_SEQUENCES_PER_BATCH = 256
# Words whose ids a task remembers at most, about 100 MB; the half that was used last stays when it is full.
_REMEMBERED = 600_000


def _byte_level() -> dict[int, int]:
    """The characters by which byte-level models name bytes: printable ones themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(others)}


_BYTE_LEVEL = _byte_level()
# Marks that are cut off a word's end; an apostrophe isn't one, as it may belong to what follows.
_MARKS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
# Letters below this one have one code point each in either case.
_SIMPLE_LETTERS = "\u0250"


class Encoder:
    """Ids of whole texts as the tokenizer gives them, as packed bytes.

    A tokenizer that drops white space encodes each word by itself, so words are
    remembered and only new ones reach it. Others get the whole text.
    """

    _PROBES = ("Foo, bar's 12\tx", " a  b\nC. ", "(d) é-f\r\n")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.code = "H" if size <= 1 << 16 else "I"
        self.kind = np.dtype(self.code)
        self.by_word = all(self._ids(p) == [i for w in p.split() for i in self._ids(w)] for p in self._PROBES)
        # Small letters that no rule changes or cuts can go straight to the model.
        self.direct = self.by_word and all(self._ids(w) == self._model_ids(w) for w in ("a", "the", "tokenizer", "über", "niño", "слово", "語"))
        self.folds = self.direct and all(self._ids(w) == self._ids(w.lower()) for w in ("A", "The", "TOKENIZER", "Élan", "ÑANDÚ", "Řeka"))
        self.cuts_marks = self.direct and all(self._ids(w + m) == self._ids(w) + self._ids(m) for w in ("a", "thes", "é") for m in (".", ",", "***", "!?", ").", "$%&"))
        self.marks = {"": b""}
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LEVEL)
        return [token.id for token in self.model.tokenize(word)]

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        rest, known, marks = [], self.known, self.marks
        for word in words:
            text = word.decode()
            # Marks after a letter are tokens of their own, whatever the word.
            letters = text.rstrip(_MARKS) if self.cuts_marks else text
            if not self.direct or not letters.isalpha():
                rest.append(word)
                continue
            if self.folds and (letters.isascii() or max(letters) < _SIMPLE_LETTERS and "\u0130" not in letters):
                small = letters.lower()
            elif letters == letters.lower() and is_normalized("NFC", letters):
                small = letters
            else:
                rest.append(word)
                continue
            end = text[len(letters):]
            if end not in marks:
                marks[end] = self._pack(self._ids(end))
            stem = small.encode()
            ids = known.get(stem) or self.earlier.get(stem)
            if ids is None:
                ids = known[stem] = self._pack(self._model_ids(small))
            known[word] = ids + marks[end]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        for word, encoding in zip(rest, found, strict=True):
            known[word] = self._pack(encoding.ids)

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._pack(self._ids(text.decode()))
        words = text.split()
        ids = list(map(self.known.get, words))
        missing = [place for place, found in enumerate(ids) if found is None]
        if missing:
            if len(self.known) > _REMEMBERED // 2:
                self.known, self.earlier, self.marks = {}, self.known, {"": b""}
            new = set()
            for word in {words[place] for place in missing}:
                if (found := self.earlier.get(word)) is None:
                    new.add(word)
                else:
                    self.known[word] = found
            self._learn(new)
            # Known words have their ids already; only the places of missing ones are looked up again.
            for place in missing:
                ids[place] = self.known[words[place]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    # A task has one core; threads of the tokenizer would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


kept_between_tasks.append(_encoder.cache_clear)


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema({
        "tokens": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length),
        "ends": pa.list_(pa.bool_(), length), "doc_ids": pa.list_(pa.int64())})


def _sequences(tokens: np.ndarray, ends: np.ndarray, ids: list, length: int, real: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of whole sequences; ends are the places of the documents' last ids among tokens."""
    mask, closing = np.zeros(len(tokens), bool), np.zeros(len(tokens), bool)
    mask[:real], closing[ends] = True, True
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), length) for v in (tokens, mask, closing)]
    cuts = np.searchsorted(ends, np.arange(0, len(tokens) + 1, length)).astype(np.int32)
    return pa.RecordBatch.from_arrays([*lists, pa.ListArray.from_arrays(cuts, pa.array(ids, pa.int64()))], schema=schema)


def _write_partition(folder: str, definition, length: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder = _encoder(definition.value)
        schema, room = _schema(encoder.kind, length), length * _SEQUENCES_PER_BATCH
        end = encoder._pack([end_id])
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.arrow"
        held, waiting, ends, ids = [], 0, [], []
        total, first, file, writer = 0, None, None, None

        def flush(everything: bool) -> None:
            nonlocal held, waiting, ends, ids
            tokens = np.frombuffer(b"".join(held), encoder.kind)
            whole = len(tokens) // length * length
            if everything and whole < len(tokens):
                tokens = np.concatenate([tokens, np.zeros(whole + length - len(tokens), encoder.kind)])
                whole = len(tokens)
            at = np.array(ends, np.int64)
            done = int(np.searchsorted(at, whole))
            if whole:
                writer.write_batch(_sequences(tokens[:whole], at[:done], ids[:done], length, min(waiting, whole), schema))
            held, waiting = [tokens[whole:].tobytes()], max(0, waiting - whole)
            ends, ids = (at[done:] - whole).tolist(), ids[done:]

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    file = store.open_output_stream(path)
                    writer, first = pa.ipc.new_file(file, schema), doc
                packed = encoder.encode(text.as_py() or b"") + end
                held.append(packed)
                waiting += len(packed) // encoder.kind.itemsize
                total += len(packed) // encoder.kind.itemsize
                ends.append(waiting - 1)
                ids.append(doc)
                if waiting >= room:
                    flush(False)
        if writer is not None:
            flush(True)
            writer.close()
            file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([first], pa.int64()), pa.array([total], pa.int64())], ["path", "first_id", "n_tokens"])
    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Writes token files to folder and returns their list: path, first_id, n_tokens, start.

    folder is a path or URI that all executors reach. start counts the ids in all
    files before. Null and empty texts hold the end id alone. Documents that share an
    id follow each other; a null id comes first. Other columns are ignored; an empty
    table writes no file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (
        docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id"))
    files = materialize(
        ordered.mapInArrow(_write_partition(folder, definition, length, end_id), "path string, first_id long, n_tokens long"), "token-files")
    # One row per file, so this order needs no more than one task.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _read_files(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    reader = pa.ipc.open_file(file)
                    crc, size = 0, 0
                    for n in range(reader.num_record_batches):
                        part = reader.get_batch(n)
                        tokens, mask, ends = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "mask", "ends"))
                        ids, tokens = part["doc_ids"].flatten(), tokens[mask].astype("<u4")
                        starts, sizes, sums, at = [], [], [], 0
                        for stop in (np.flatnonzero(ends) + 1).tolist():
                            sizes.append(size + stop - at)
                            sums.append(zlib.crc32(tokens[at:stop], crc))
                            starts.append(start)
                            start, crc, size, at = start + sizes[-1], 0, 0, stop
                        crc, size = zlib.crc32(tokens[at:], crc), size + len(tokens) - at
                        yield pa.RecordBatch.from_arrays(
                            [ids, *(pa.array(v, pa.int64()) for v in (starts, sizes, sums))], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Reads the documents back from the listed files: doc_id, start, n_tokens and ids_crc32, the
    CRC-32 of the ids as little-endian 32-bit integers."""
    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(
        _read_files(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes docs as token files and returns what reading them gives.

    The tokenizer defaults to word_bpe_49k.json in TOKENIZER_DIR, the folder to a new
    one in the shared checkpoint folder.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or f"{checkpoint_folder(docs.sparkSession).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(docs, folder, tokenizer_file), folder)
