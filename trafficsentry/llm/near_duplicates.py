"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct runs of five words. Two documents are
linked when their sets' Jaccard similarity reaches a limit, and linked documents
form components, of which one document is kept.

1. Documents with equal sets collapse to the one with the smallest id, so a
   thousand exact copies cost one comparison, not half a million.
2. One hash pass gives each set 128 bins with the smallest hash in each (one
   permutation); empty bins borrow from a non-empty one in an order fixed per bin
   (optimal densification). A few bins form a band; sets that agree on a band share
   a bucket. Bands are as wide as they can be while they miss a pair at the limit at
   most once in a million: five bins for 0.85, four for 0.80.
3. Each bucket is a star: its centre, the member that shares the most buckets, is
   compared with every other member. A group of n near copies thus costs n pairs,
   and the text that the copies derive from tends to be the centre.
   These pairs are confirmed on the full sets.
4. What a star can miss is a link between two members of which one is not linked
   to the centre. Each member outside its bucket's main component is therefore
   compared with all members of other components, first on the 128 bins. A member that
   comes near another one in the first bucket that they share is open.
5. The open members of a bucket are compared on their full sets, in blocks of bounded
   size. A task returns only as many links as it takes to connect the components that it
   found linked, so its output grows with the members and not with their pairs.

Pairs, sets and labels are written to the shared checkpoint folder between the
steps; nothing is collected to Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.llm.row_keys import with_row_keys
from trafficsentry.llm.words import SPACED_FOLDED, Words, find_words, in_parts, mix, text_bytes, whole_windows, window_hashes
from trafficsentry.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BINS = 128
BLOCK_SETS = 128
BLOCK_BYTES = 4 << 20
# Shingles that are compared at once.
_COLUMNS = 1 << 14
MISSED = 1e-6


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin.

    A text with fewer words than size is one shingle; one without words has none.
    """
    hashes = np.zeros(len(words.hashes), np.uint64)
    used = np.zeros(len(words.hashes), bool)
    whole = whole_windows(words, size)
    hashes[whole], used[whole] = window_hashes(words.hashes, size)[whole], True
    for length in range(1, size):
        short = words.first[:-1][words.counts == length]
        if len(short):
            hashes[short], used[short] = window_hashes(words.hashes, length)[short], True
    first = np.concatenate([[0], np.cumsum(used)])[words.first]
    values = hashes[used]
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        values[begin:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[first[:-1][np.diff(first) > 0]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


# For each bin, all bins in the order in which it borrows from them when it is empty.
_DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BINS minimum hashes per set. A set without shingles gets zeros."""
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = (values >> np.uint64(57)).astype(np.int64)
    # Hashes ascend within a set, so the first in a bin is its minimum.
    place = sets * BINS + bins
    lead = np.ones(len(values), bool)
    lead[1:] = place[1:] != place[:-1]
    table = np.zeros((len(first) - 1) * BINS, np.uint64)
    filled = np.zeros(len(table), bool)
    table[place[lead]], filled[place[lead]] = values[lead], True
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, BINS))
    for attempt in range(BINS):
        if not len(empty):
            break
        donor = empty // BINS * BINS + _DONORS[empty % BINS, attempt]
        found = filled[donor]
        table[empty[found]] = table[donor[found]]
        empty = empty[~found]
    return table.reshape(-1, BINS)


def bands_for(percent: int) -> np.ndarray:
    """The bins of each band: the widest bands that miss a pair at the limit at most once in a million."""
    width = next((w for w in range(BINS, 1, -1) if (1 - (percent / 100) ** w) ** (BINS // w) <= MISSED), 1)
    return np.arange(BINS // width * width).reshape(-1, width)


def _band_keys(table: np.ndarray, bands: np.ndarray) -> pa.Array:
    """For each set, one key per band, made from the hashes in the band's bins."""
    keys = np.zeros((len(table), len(bands)), np.uint64)
    for band, columns in enumerate(bands):
        key = np.full(len(table), band + 1, np.uint64)
        for column in columns:
            key = mix(key + table[:, column])
        keys[:, band] = key
    return pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), len(bands)).cast(pa.list_(pa.int64()))


def _sign_batches(size: int, percent: int):
    bands = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values, first = distinct_shingles(find_words(*text_bytes(batch["text"]), SPACED_FOLDED), size)
            counts = np.diff(first)
            # Two sums over the distinct hashes name the set; with its size they tell sets apart.
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)]) for v in (values, mix(values))]
            keys = _band_keys(signatures(values, first), bands)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["named"], pa.array(counts.astype(np.int64))]
                + [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums] + [keys],
                ["id", "named", "n_shingles", "sum1", "sum2", "bands"],
            )
    return sign


def _shingle_batches(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values, first = distinct_shingles(find_words(*text_bytes(batch["text"]), SPACED_FOLDED), size)
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer((first * 8).astype(np.int64)), pa.py_buffer(values)])
            marks = pa.array([row.tobytes() for row in signatures(values, first).astype(np.uint32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed.cast(pa.binary()), marks], ["id", "shingles", "marks"])
    return shingles


def least_equal_bins(percent: int) -> int:
    """The number of equal bins that a pair at the limit falls short of once in a million times."""
    chance, below = percent / 100, 0.0
    for equal in range(BINS + 1):
        below += math.comb(BINS, equal) * chance**equal * (1 - chance) ** (BINS - equal)
        if below > MISSED:
            return equal
    return BINS


def _open_batches(percent: int):
    """The members (bucket, id) that may be linked with a member of another component in the first bucket that both share."""
    least, bands = least_equal_bins(percent), bands_for(percent)

    def columns(block: pa.ListScalar) -> tuple[np.ndarray, ...]:
        ids, labels, sizes, marks = block.values.flatten()
        return *(x.to_numpy() for x in (ids, labels, sizes)), np.frombuffer(b"".join(marks.to_pylist()), np.uint32).reshape(-1, BINS)

    def find_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = set()
        for batch in batches:
            fresh = set()
            for bucket, band, outside, everyone in zip(*(batch[c].to_pylist() for c in ("bucket", "band")), batch["outside"], batch["everyone"], strict=True):
                ids, labels, sizes, marks = columns(everyone)
                for own, label, size, mark in zip(*columns(outside), strict=True):
                    near = np.flatnonzero((labels != label) & (np.minimum(sizes, size) * 100 >= np.maximum(sizes, size) * percent))
                    equal = marks[near] == mark
                    likely = equal.sum(axis=1) >= least
                    near, equal = near[likely], equal[likely]
                    near = near[equal[:, bands].all(axis=2).argmax(axis=1) == band]
                    if len(near):
                        fresh.update((bucket, i) for i in (own, *ids[near].tolist()))
            fresh -= told
            told |= fresh
            found = np.array(list(fresh), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["bucket", "id"])
    return find_open


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each set on the left with each on the right."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (left, right)]
    shared = np.intersect1d(*(np.unique(values) for values, _ in sides), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(shared), _COLUMNS):
        part = shared[begin:begin + _COLUMNS]
        tables = []
        for (values, owner), sets in zip(sides, (left, right), strict=True):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            held = part[at] == values
            table = np.zeros((len(sets), len(part)), np.float32)
            table[owner[held], at[held]] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts.astype(np.int64)


def _connecting_batches(percent: int):
    """Links (a, b) between components, enough to connect all components of which members are linked."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots: dict[int, int] = {}

        def root(label: int) -> int:
            while roots.setdefault(label, label) != label:
                roots[label] = label = roots[roots[label]]
            return label

        for batch in batches:
            found = []
            for pair in zip(batch["left"], batch["right"], strict=True):
                labels, sets = zip(*((labels.to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in sets]) for labels, sets in (p.values.flatten() for p in pair)), strict=True)
                common = common_counts(*sets)
                sizes = [np.array([len(x) for x in side]) for side in sets]
                linked = (labels[0][:, None] != labels[1]) & (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common))
                a, b = np.nonzero(linked)
                for link in np.unique(np.stack([labels[0][a], labels[1][b]], axis=1), axis=0).tolist():
                    a, b = map(root, link)
                    if a != b:
                        roots[a] = b
                        found.append(link)
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
    return connect


def _confirm_batches(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["a_set"], batch["b_set"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                at = np.searchsorted(large, small)
                at[at == len(large)] = 0
                common = int((large[at] == small).sum())
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def linked_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node (columns node, label), over links (a, b) in either direction.

    Each round a node takes the smallest label among its neighbours and then the
    label of that label, so long chains close in a logarithmic number of rounds.
    Isolated nodes keep themselves.
    """
    both = materialize(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select(F.col("b"), F.col("a"))).where("node != other").distinct(), "links")
    labels = materialize(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.withColumnsRenamed({"node": "other", "label": "offer"}), "other")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = materialize(
            stepped.join(jump, "label", "left")
            .select("node", "old", F.least("label", F.coalesce("further", "label")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            break
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Every document with its component.

    Returns one row per input row: the id, n_shingles (size of its set),
    component_id (smallest id reachable over links, itself included) and kept
    (whether it is the one of its component). Only A-Z are folded to lower case;
    words end at ASCII white space. Texts that are null, empty or blank have no
    shingles and are linked with nothing. Rows that repeat an id are the same
    node; rows without an id are nodes of their own, and a component of such rows
    alone has a number from 2^62 on as its component_id. An empty table gives an empty result. Other columns are ignored.
    """
    texts = with_row_keys(docs.select(F.col(id_column).alias("own_id"), F.col(text_column).cast("binary").alias("text")), "own_id", "id")
    texts = texts.select("id", F.col("own_id").isNotNull().alias("named"), "text")
    signed = materialize(
        texts.mapInArrow(_sign_batches(shingle_words, percent), "id long, named boolean, n_shingles long, sum1 long, sum2 long, bands array<long>"),
        "signatures")
    same = ["n_shingles", "sum1", "sum2"]
    sets = materialize(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("one"))
        .select(*same, "one.id", "one.bands"), "distinct-sets")
    links = _links(texts, sets, percent, shingle_words)
    labels = linked_components(sets.select(F.col("id").alias("node")), links)
    by_set = sets.select(*same, F.col("id").alias("node")).join(labels, "node").select(*same, "label")
    return (
        signed.drop("bands").join(by_set, same, "left")
        .select(
            F.when(F.col("named"), F.col("id")).alias(id_column), "n_shingles", F.coalesce("label", "id").alias("component_id"),
            (F.coalesce("label", "id") == F.col("id")).alias("kept"),
        )
    )


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the limit."""
    shingles = shingles.select("id", "shingles")
    return materialize(
        pairs.join(shingles.withColumnsRenamed({"id": "a", "shingles": "a_set"}), "a")
        .join(shingles.withColumnsRenamed({"id": "b", "shingles": "b_set"}), "b")
        .mapInArrow(_confirm_batches(percent), "a long, b long"), "confirmed")


def _pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs from rows with id, n_shingles, other and other_size, without those
    whose sizes alone rule out the limit."""
    near_size = F.least("n_shingles", "other_size") * 100 >= F.greatest("n_shingles", "other_size") * percent
    return candidates.where((F.col("id") != F.col("other")) & near_size).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _blocks(members: DataFrame, count: str, name: str) -> DataFrame:
    """The members of each bucket, count in all, in lists of about BLOCK_SETS."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col(count) / BLOCK_SETS))
    return members.groupBy("bucket", "band", block.alias("block")).agg(
        F.collect_list(F.struct("id", "label", "n_shingles", "marks")).alias(name)).drop("block")


def open_members(members: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The members (bucket, id) that the bins tell may be linked with members of other components.

    members has bucket, band, id, n_shingles and label; marks has each id's bins.
    """
    placed = materialize(members, "labelled-members")
    main = (
        placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("size"))
        .groupBy("bucket").agg(F.sum("size").alias("all"), F.max(F.struct("size", "label")).alias("main"))
        .where("all > main.size").select("bucket", "all", (F.col("all") - F.col("main.size")).alias("others"), F.col("main.label").alias("main")))
    placed = placed.join(main, "bucket").join(marks.select("id", "marks"), "id")
    blocks = _blocks(placed.where("label != main"), "others", "outside").join(_blocks(placed, "all", "everyone"), ["bucket", "band"])
    return blocks.select("bucket", "band", "outside", "everyone").mapInArrow(_open_batches(percent), "bucket long, id long").distinct()


def connecting_links(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between the components of linked members of a bucket. members has bucket, id and label; shingles has the full sets."""
    placed = materialize(members.join(shingles.select("id", "shingles"), "id"), "open-members")
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.octet_length("shingles")).alias("bytes"))
    parts = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("bytes") / BLOCK_BYTES))
    blocks = placed.join(sizes, "bucket").groupBy("bucket", F.pmod(F.xxhash64("id"), parts).alias("block")).agg(
        F.collect_list(F.struct("label", "shingles")).alias("sets"))
    blocks = materialize(blocks, "set-blocks")
    pairs = blocks.withColumnRenamed("sets", "left").join(
        blocks.select("bucket", F.col("block").alias("other"), F.col("sets").alias("right")), "bucket").where("block <= other")
    return pairs.repartition("bucket", "block", "other").select("left", "right").mapInArrow(_connecting_batches(percent), "a long, b long")


def _links(texts: DataFrame, sets: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Confirmed links between distinct sets, enough to connect all that are linked."""
    members = sets.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    rank = members.groupBy("id", "n_shingles").agg(F.sum("size").alias("rank"))
    nodes = materialize(rank, "bucket-members")
    shingles = materialize(
        texts.join(nodes, "id", "left_semi")
        .mapInArrow(_shingle_batches(shingle_words), "id long, shingles binary, marks binary"), "shingles")

    ranked = members.drop("size").join(nodes.select("id", "rank"), "id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("rank", (-F.col("id")).alias("id"), "n_shingles")).alias("c"))
    stars = members.join(centres, "bucket").select(
        "id", "n_shingles", (-F.col("c.id")).alias("other"), F.col("c.n_shingles").alias("other_size"))
    links = _confirmed(_pairs(stars, percent), shingles, percent)

    labels = linked_components(nodes.select(F.col("id").alias("node")), links)
    labels = labels.withColumnRenamed("node", "id")
    near = materialize(open_members(members.drop("size").join(labels, "id"), shingles, percent), "open-ids")
    return links.union(materialize(connecting_links(near.join(labels, "id"), shingles, percent), "connecting-links"))
