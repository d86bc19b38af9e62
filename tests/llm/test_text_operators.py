"""Operators on documents against plain row-by-row versions, over made-up texts with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trafficsentry.llm import license_notices, line_labels, near_duplicates, phrase_index, repeated_passages, site_quality, source_mix, token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, label string, bucket int"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented words; copies with edits, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñü", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(40, 300))) for _ in range(40)]
    for n in range(30):
        copy = texts[n % 6].split()
        for _ in range(n % 5):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy).capitalize())
    passage = " ".join(rng.choices(words, k=50))
    texts += [f"{texts[n]} {passage}.\n{texts[n + 7]}" for n in range(8, 14)]
    return texts + [None, "", " \n\t ", "one", "One", "a b c d e", "x\x0by\x1cz, q", "da " * 80, "long " + " ".join(rng.choices(words, k=30000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en", None if n % 7 == 0 else f"s{n % 4}", 3, "x", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    return [rows[n] for n in sorted(rows)]


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = SPACED.findall(fold(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), c, c == n) for n, (s, c) in enumerate(zip(sets, label, strict=True))]


def test_every_member_outside_the_main_component_is_compared(spark):
    # One bucket: 300 members of the main component, and 200 others of which each resembles one of the 300.
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 1 << 32, (500, near_duplicates.BINS), np.uint32)
    bins[300:, 10:] = bins[:200, 10:]
    # They first agree in the third band, so the bucket of that band has to find them, and one of a later band need not.
    members = spark.createDataFrame(
        [(band, band, n, 100, 0 if n < 300 else n) for band in (2, 3) for n in range(500)], "bucket long, band int, id long, n_shingles long, label long")
    marks = spark.createDataFrame([(n, bytearray(row.tobytes())) for n, row in enumerate(bins)], "id long, marks binary")
    got = {(r.bucket, r.id) for r in near_duplicates.open_members(members, marks, 85).collect()}
    assert got == {(2, n) for n in range(500) if not 200 <= n < 300}


def edited(rng, words, edits):
    copy = list(words)
    for place in rng.sample(range(len(words)), edits):
        copy[place] = f"x{rng.random()}"
    return copy


def test_a_large_group_of_distant_copies_keeps_its_few_links(spark):
    # Made up: 800 copies that are too far from each other for a link, and close copies of every 40th of them.
    rng = random.Random(8)
    base = [f"w{n}" for n in range(600)]
    texts = [edited(rng, base, 11) for _ in range(800)]
    texts += [edited(rng, texts[n], 2) for n in range(0, 800, 40)]
    sets = [{tuple(t[k:k + 5]) for k in range(596)} for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = list(range(len(texts)))
    for a, b in sorted(linked):
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in by_id(near_duplicates.near_duplicate_groups(docs))] == label
    # Rows grow with the members, although most of them come near each other.
    shingles = docs.select(docs.doc_id.alias("id"), docs.text.cast("binary").alias("text")).mapInArrow(
        near_duplicates._shingle_batches(5), "id long, shingles binary, marks binary")
    members = spark.createDataFrame([(1, n, n) for n in range(len(texts))], "bucket long, id long, label long")
    links = [(r.a, r.b) for r in near_duplicates.connecting_links(members, shingles, 85).collect()]
    assert len(links) < 2 * len(texts) and set(links) | {(b, a) for a, b in links} <= {p for a, b in linked for p in ((a, b), (b, a))}


def test_common_counts_equal_set_intersections():
    rng = np.random.default_rng(3)
    sides = [[np.unique(rng.integers(0, 40_000, size)).astype(np.uint64) for size in sizes] for sizes in ((5, 30_000, 1), (20_000, 3))]
    assert near_duplicates.common_counts(*sides).tolist() == [[len(np.intersect1d(a, b)) for b in sides[1]] for a in sides[0]]


def test_near_copies_at_four_fifths_are_dropped(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_documents_without_an_id_count_like_others(spark):
    # Made up: a text with and without an id, and two texts that only rows without an id have.
    a, b, c = (" ".join(f"{x}{n}" for n in range(50)) for x in "abc")
    docs = spark.createDataFrame([(1, a), (2, a), (None, a), (None, b), (None, b), (None, c)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in groups) == [(0, False), (0, False), (0, True), (0, True), (1, True), (2, False)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (0, c), (1, a)]
    passages = repeated_passages.without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in passages) == [(0, 0), (0, 50), (0, 50), (0, 50), (1, 50), (2, 50)]


def test_chains_of_links_become_one_component(spark):
    nodes = spark.createDataFrame([(n,) for n in range(60)], "node long")
    links = spark.createDataFrame([(n, n + 1) for n in range(10, 50)], "a long, b long")
    got = {r.node: r.label for r in near_duplicates.linked_components(nodes, links).collect()}
    assert got == {n: 10 if 10 <= n <= 50 else n for n in range(60)}


def test_repeated_windows_are_removed(docs, texts):
    words = [SPACED.findall(t or "") for t in texts]
    starts = collections.Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    for row, own in zip(by_id(repeated_passages.without_repeated_passages(docs)), words, strict=True):
        gone = {p for k in range(len(own) - 34) if starts[tuple(own[k : k + 35])] > 1 for p in range(k, k + 35)}
        kept = " ".join(w for p, w in enumerate(own) if p not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept)


def test_benchmark_windows_are_found(spark, docs, texts):
    # Made up: items cut from the documents above, one short, one empty, one repeated, one absent.
    items = [(n, " ".join((texts[n] or "").upper().split()[5:30])) for n in range(6)] + [(90, "one"), (91, ""), (92, None), (3, "a b"), (93, "no such words")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(fold(text))
        for k in range(max(0, len(words) - 12) or bool(words)):
            windows[tuple(words[k : k + 13])].add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row, text in zip(by_id(phrase_index.benchmark_overlap(docs, benchmark)), texts, strict=True):
        words, hit, found = ALPHANUMERIC.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_matches_allow_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "red fox jumps over"), (2, "red quick fox jumps over"), (3, "over red")], "doc_id long, text string")
    index = phrase_index.PhraseIndex(docs, spark.createDataFrame([(7, "red fox")], "item_id long, text string"))
    assert {(r.id, r.distance) for r in index.near_matches(1).collect()} == {(1, 0), (2, 1)}


def test_mix_meets_its_targets(docs, texts):
    got = by_id(source_mix.mix_sources(docs))
    total = sum(r.size for r in got)
    assert [r.size for r in got] == [len(SPACED.findall(t or "")) for t in texts]
    sources = {r.source: r for r in got}
    assert sum(r.target for r in sources.values()) == pytest.approx(total)
    for source, row in sources.items():
        own = [r for r in got if r.source == source]
        # Documents are taken whole, so half of the largest is the most that can be missing or over.
        assert row.target <= 3 * row.source_size and abs(sum(r.taken for r in own) - row.target) <= max(r.size for r in own) / 2
    assert got == by_id(source_mix.mix_sources(docs.repartition(3)))


def test_a_very_long_document_does_not_end_the_draw(spark):
    # Made up: in source a, one text is longer than all others together.
    rows = [(n, "w " * 100, "a") for n in range(60)] + [(60, "w " * 9000, "a")] + [(n, "w " * 100, "b") for n in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        got = source_mix.mix_sources(docs, weights=(1.0, 2.0), seed=seed).where("source = 'a'").collect()
        reachable = min(abs(100 * short + 9000 * long - got[0].target) for short in range(61) for long in (0, 1))
        assert abs(sum(r.taken for r in got) - got[0].target) <= max(50, reachable)


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3, None: 0})


def test_token_files_hold_what_the_tokenizer_gives(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, text in zip(by_id(token_files.token_file_round_trip(docs)), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_licence_notices_survive_typing_errors(spark):
    rows = [
        (1, "Text. Released under the MIT License."), (2, "All rigths reserved"), (3, "relaesed under tha mit license"),
        (4, "Apache License, Version 2.0 and Apache-License version 2"), (5, "nothing of that kind"), (6, None), (7, "")]
    got = by_id(license_notices.notice_labels(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (1, 2, 2, "mit"), (0, None, None, ""), (0, None, None, ""), (2, 0, 6, "apache-2"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "")]
    assert [r.labels for r in got][:3] == ["mit", "", "mit"]
    assert got[0].score == 1.0 and 0 < got[2].score < 1 and got[4].score == 0


def test_the_closest_of_overlapping_notices_counts(spark):
    rows = [
        (1, "Licensed under the GNU General Public License, version 3 or later"), (2, "Licensed under the GNU General Public License"),
        (3, "licensed under CC-BY-SA"), (4, "Licensed undr CC BY-ND. Elsewhere: GNU Lesser General Public Licence"),
        (5, "SPDX-License-Identifier: GPL-2.0")]
    got = by_id(license_notices.notice_labels(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [r.labels for r in got] == ["gpl-3", "gpl", "cc-by-sa", "cc-by-nd,lgpl", "gpl-2"]


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_equal_comparing_every_run_of_words(spark):
    """Each text holds one notice at most, with up to one edit too many."""
    rng = random.Random(4)
    notices = [("all rights reserved by the makers", "own"), ("free to copy and share", "free")]
    rows = []
    for n in range(300):
        text = list(notices[n % 2][0])
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice([[], [rng.choice("abcxyz")], [text[at], rng.choice("abcxyz")]])
        rows.append((n, f"zzz {''.join(text)} qqq www"))
    got = {r.doc_id: [(m.label, m.edits) for m in r.notices] for r in license_notices.find_notices(
        spark.createDataFrame(rows, "doc_id long, text string"), notices=tuple(notices)).collect()}
    for n, text in rows:
        words = text.split()
        runs = [" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
        best = [(min(edits_between(run, notice) for run in runs), len(notice) // 10, label) for notice, label in notices]
        assert got[n] == [(label, edits) for edits, most, label in best if edits <= most], text


def test_line_counts_and_labels(spark):
    good = "The quiet river runs past the old mill and the green field."
    poor = "BUY!! NOW!! $$$ ### %%% &&&"
    rows = [(n, "\n".join([good, f"It was day {n} of a long and sunny summer."] * 1 + [poor, poor + str(n)] * (n % 2))) for n in range(40)]
    rows = [(n, t if n % 2 == 0 else "\n".join([poor, poor + str(n), f"{poor} {n} {poor[::-1]}"])) for n, t in rows] + [(100, None), (101, ""), (102, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 2 == 0)) for n in range(40)], "doc_id long, quality int")
    got = {r.doc_id: r for r in line_labels.judge_documents(docs, line_labels.train_field(docs, labels)).collect()}
    assert all(got[n].kept == (n % 2 == 0) for n in range(40))
    assert all(got[n].base_failed and not got[n].kept and got[n].n_words == 0 for n in (100, 101, 102))


def test_viterbi_equals_trying_all_labellings():
    rng = np.random.default_rng(3)
    for _ in range(50):
        scores, same = rng.normal(size=6), rng.normal()
        def value(labels):
            return sum(s for s, x in zip(scores, labels, strict=True) if x) + same * sum(a == b for a, b in zip(labels, labels[1:], strict=False))
        best = max((tuple(bool(n >> k & 1) for k in range(6)) for n in range(64)), key=value)
        assert tuple(line_labels.label_lines(scores, same)) == best


def test_classifier_on_documents_it_has_not_seen(spark):
    rng = random.Random(9)
    words = [f"w{n}" for n in range(300)]
    rows, labels = [], []
    for n in range(600):
        text = rng.choices(words, k=60)
        if n % 4 == 0:
            text[rng.randrange(60)] = "rotten"
        rows.append((n, " ".join(text), "en", f"s{n % 3}"))
        labels.append((n, 1, int(n % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = site_quality.train_text_model(docs, spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int"))
    got = by_id(site_quality.classify_documents(docs, model))
    right = sum(r.kept == (r.doc_id % 4 != 0) for r in got[400:])
    assert right >= 196


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).isEmpty()
    assert repeated_passages.without_repeated_passages(docs).isEmpty()
    assert phrase_index.benchmark_overlap(docs, items).isEmpty()
    assert source_mix.mix_sources(docs).isEmpty()
    assert token_files.token_file_round_trip(docs).isEmpty()
    assert license_notices.notice_labels(docs).isEmpty()
    assert line_labels.judge_documents(docs, line_labels.train_field(docs, labels)).isEmpty()
    assert site_quality.classify_documents(docs, site_quality.train_text_model(docs, labels)).isEmpty()
