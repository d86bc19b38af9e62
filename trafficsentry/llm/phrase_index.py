"""Find benchmark passages in training documents with a positional inverted index.

The index stores postings of training words: (term, document, position). A
benchmark window of 13 words is looked up from its rarest term on: the positions of
the rarest and the second rarest term, each less the term's offset in the window,
are intersected, and what remains is confirmed on all its words. Only terms that
some window is looked up by need postings, so the index stays far smaller than
the texts, and its rarest-first order keeps frequent words out of every join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.llm.row_keys import FIRST_OWN_KEY, with_row_keys
from trafficsentry.llm.words import ALPHANUMERIC, covered, find_words, in_parts, text_bytes, window_hashes
from trafficsentry.session import materialize

WINDOW_WORDS = 13
# Terms that one pass over the documents looks for: 16 MB to each task. More terms take more passes.
TERMS_PER_PASS = 2_000_000
# Bits of the filter that spares other documents the shuffle to their candidate places: 8 MB, whatever the input.
FILTER_BITS = 1 << 26
_PART_BITS = 1 << 15


def _window_batches(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words = find_words(*text_bytes(batch["text"]), ALPHANUMERIC)
            rows = []
            for item, begin, end in zip(batch["id"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                size = min(window, end - begin)
                if size:
                    for at, phrase in enumerate(window_hashes(words.hashes[begin:end], size), begin):
                        rows.append((item, int(phrase.view(np.int64)), size, words.hashes[at : at + size].view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["id"].type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.list_(pa.int64()))], ["id", "phrase", "size", "terms"])
    return windows


class _TermSet:
    """Membership of many hashes in a sorted set, most of them settled by one table look-up."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.table = np.zeros(1 << 20, bool)
        self.table[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The indexes of hashes that are in the set."""
        if not len(self.terms):
            return np.zeros(0, np.int64)
        likely = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, hashes[likely]), len(self.terms) - 1)
        return likely[self.terms[at] == hashes[likely]]


def _term_blocks(terms: DataFrame) -> Iterator:
    """The distinct terms as broadcast sets of a bounded size each."""
    blocks = 1 + terms.count() // TERMS_PER_PASS
    for block in range(blocks):
        part = terms.where(F.pmod("term", F.lit(blocks)) == block).toArrow()["term"].to_numpy()
        yield terms.sparkSession.sparkContext.broadcast(_TermSet(part.astype(np.int64).view(np.uint64)))


def _count_batches(wanted):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            hashes = find_words(*text_bytes(batch["text"]), ALPHANUMERIC).hashes
            terms, counts = np.unique(hashes[wanted.value.places(hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])
    return count


def _posting_batches(wanted):
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words = find_words(*text_bytes(batch["text"]), ALPHANUMERIC)
            at = wanted.value.places(words.hashes)
            text = np.searchsorted(words.first, at, "right") - 1
            place = np.searchsorted(at, words.first).astype(np.int32)
            lists = [pa.ListArray.from_arrays(place, pa.array(v)) for v in
                     (words.hashes[at].view(np.int64), (at - words.first[text]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words.counts)] + lists, ["id", "n_words", "terms", "positions"])
    return postings


def _filter_slot():
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))


def _id_filter(ids: DataFrame):
    """A broadcast bitmap of hashed ids. It has a fixed size: it may let a few other ids through, but holds back none of these."""
    parts = (
        ids.select(_filter_slot().alias("slot")).groupBy(F.floor(F.col("slot") / _PART_BITS).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _PART_BITS).alias("bits")))
    bitmap = np.zeros((FILTER_BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _filtered_batches(wanted):
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch["slot"].to_numpy()
            held = (wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
            yield batch.select(["id", "text"]).filter(pa.array(held.astype(bool)))
    return filtered


def _confirm_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the places at which a document has all words of the phrase, and counts the words in any of them."""
    for batch in in_parts(batches):
        words = find_words(*text_bytes(batch["text"]), ALPHANUMERIC)
        hits, phrases = [], []
        for places, begin, end in zip(batch["places"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
            hashes = words.hashes[begin:end]
            start, size, phrase = (np.array([p[k] for p in places], np.int64) for k in ("start", "size", "phrase"))
            found = np.zeros(len(places), bool)
            for length in np.unique(size):
                own = np.flatnonzero((size == length) & (start >= 0) & (start + length <= len(hashes)))
                if len(own):
                    found[own] = window_hashes(hashes, int(length))[start[own]] == phrase[own].view(np.uint64)
            hits.append(int(covered(start[found], size[found], len(hashes)).sum()))
            phrases.append(np.unique(phrase[found]))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(hits, pa.int64()), pa.array(phrases, pa.list_(pa.int64()))], ["id", "n_hit", "phrases"])


class PhraseIndex:
    """Documents' postings for the phrases of a set of items.

    Words are runs of ASCII letters and digits (capitals folded) and of characters
    beyond ASCII. An item gives all its windows of window words; a shorter one is a
    single phrase; one without words gives none.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"):
        self.texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
        items = items.select(F.col(item_column).cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
        self.windows = materialize(
            items.mapInArrow(_window_batches(window), "id string, phrase long, size int, terms array<long>"), "windows")
        self.keys = materialize(self._rarest_terms(), "phrase-keys")
        terms = self.keys.select(F.explode(F.array("first.term", "second.term")).alias("term")).where("term is not null").distinct()
        parts = [
            self.texts.mapInArrow(_posting_batches(block), "id long, n_words long, terms array<long>, positions array<int>")
            for block in _term_blocks(terms)]
        found = [materialize(part, "document-terms") for part in parts]
        self.lengths = found[0].select("id", "n_words")
        postings = [f.select("id", F.explode(F.arrays_zip("terms", "positions")).alias("p")) for f in found]
        every = postings[0]
        for more in postings[1:]:
            every = every.union(more)
        every = every.select("id", F.col("p.terms").alias("term"), F.col("p.positions").alias("position"))
        self.postings = materialize(every.repartitionByRange("term", "id").sortWithinPartitions("term", "id", "position"), "postings")

    def _rarest_terms(self) -> DataFrame:
        """Each distinct phrase with its rarest and second rarest term and their offsets; phrases with a term
        that no document has are left out."""
        phrases = self.windows.dropDuplicates(["phrase"]).select("phrase", "size", F.posexplode("terms").alias("offset", "term"))
        counts = None
        for block in _term_blocks(phrases.select("term").distinct()):
            part = self.texts.select("text").mapInArrow(_count_batches(block), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            part = materialize(part, "term-counts")
            counts = part if counts is None else counts.union(part)
        order = F.array_sort(F.collect_list(F.struct("n", "offset", "term")))
        return (
            phrases.join(counts, "term").groupBy("phrase", "size").agg(order.alias("t")).where(F.size("t") == F.col("size"))
            .select("phrase", "size", F.get("t", F.lit(0)).alias("first"), F.get("t", F.lit(1)).alias("second")))

    def _aligned(self, slop: int) -> DataFrame:
        """Where the two rarest terms of a phrase stand as in the phrase, give or take slop words."""
        first = self.keys.select("phrase", "size", F.col("first.term").alias("term"), F.col("first.offset").alias("offset"), "second")
        lead = first.join(self.postings, "term").select("phrase", "size", "second", "id", (F.col("position") - F.col("offset")).alias("start"))
        alone = lead.where("second is null").select("phrase", "size", "id", "start", F.lit(0).alias("distance"))
        lead = lead.where("second is not null").withColumn("term", F.col("second.term"))
        if not slop:
            lead = lead.withColumn("position", (F.col("start") + F.col("second.offset")).cast("int"))
            both = lead.join(self.postings, ["term", "id", "position"], "left_semi").withColumn("distance", F.lit(0))
        else:
            distance = F.abs(F.col("position") - F.col("start") - F.col("second.offset"))
            both = lead.join(self.postings, ["term", "id"]).withColumn("distance", distance).where(F.col("distance") <= slop)
        return alone.union(both.select("phrase", "size", "id", "start", "distance"))

    def near_matches(self, slop: int) -> DataFrame:
        """Proximity matches (id, item_id, start, distance): places where the two rarest terms of a phrase
        stand up to slop words nearer or farther apart than in the phrase."""
        return (
            self._aligned(slop).join(self.windows.select("phrase", F.col("id").alias("item_id")), "phrase")
            .groupBy("id", "item_id", "start").agg(F.min("distance").alias("distance")))

    def exact_matches(self) -> DataFrame:
        """Documents that hold a whole phrase: id, n_hit (words inside any occurrence) and item_ids in string order."""
        places = materialize(
            self._aligned(0).groupBy("id").agg(F.collect_set(F.struct("start", "size", "phrase")).alias("places")), "places")
        texts = self.texts.withColumn("slot", _filter_slot()).mapInArrow(_filtered_batches(_id_filter(places)), "id long, text binary")
        found = materialize(
            texts.join(places, "id").mapInArrow(_confirm_batches, "id long, n_hit long, phrases array<long>").where("n_hit > 0"),
            "exact-matches")
        items = (
            found.select("id", F.explode("phrases").alias("phrase"))
            .join(self.windows.select("phrase", F.col("id").alias("item_id")).distinct(), "phrase")
            .groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
        return found.select("id", "n_hit").dropDuplicates(["id"]).join(items, "id", "left")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per document: doc_id, n_words, n_hit (words inside an occurrence
    of a benchmark window), item_ids (string order; empty if none) and contaminated
    (n_hit reaches percent of n_words and is not 0). Null and empty texts have no
    words and are clean; items without words match nothing; an item without an id
    counts as a hit but is not listed. An empty benchmark leaves every document clean.
    Rows that repeat a doc_id must repeat its text; rows without one are judged by
    themselves. Other columns are ignored.
    """
    texts = with_row_keys(docs.select("doc_id", "text"), "doc_id", "id")
    found = keyed_overlap(texts.select("id", "text"), benchmark, window, percent)
    return found.select(F.when(F.col("id") < FIRST_OWN_KEY, F.col("id")).alias("doc_id"), "n_words", "n_hit", "item_ids", "contaminated")


def keyed_overlap(texts: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """As benchmark_overlap, for texts with a key (id) that is never null and that the result has as well."""
    index = PhraseIndex(texts, benchmark, window, id_column="id")
    hit = F.coalesce("n_hit", F.lit(0))
    return index.lengths.join(index.exact_matches(), "id", "left").select(
        "id", "n_words", hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((hit > 0) & (hit * 100 >= F.col("n_words") * percent)).alias("contaminated"))
