"""Exact copies, the document manifest and whitened embeddings against plain versions, with odd rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficsentry.llm import exact_copies, manifest, whitening


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made up for the test: copies up to case, capitals outside A-Z, empty and null texts, a very long one, repeated and missing ids.
TEXTS = ["Same", "same", "SAME", "Été", "été", "ÉTÉ", "", None, " ", "x" * 200_000 + "İ", "X" * 200_000 + "İ"]
ROWS = [(n, t) for n, t in enumerate(TEXTS * 3)] + [(5, "twice"), (5, "twice"), (None, "Same"), (None, "alone"), (None, "Pair"), (None, "pair")]


@pytest.mark.parametrize("keep_largest", [False, True])
def test_exact_copies_equal_a_plain_grouping(spark, keep_largest):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], "doc_id long, text string, holder int, digest string").repartition(7)
    got = exact_copies.exact_copy_groups(docs, keep_largest).collect()
    groups = {}
    for i, text in ROWS:
        groups.setdefault(sha(fold(text)), []).append(i)
    choose = max if keep_largest else min
    keep = {text: choose((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    key = lambda r: (r[0] is None, r[0] or 0, r[-1], str(r))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(
        ((i, keep[sha(fold(t))], len(groups[sha(fold(t))]), sha(fold(t))) for i, t in ROWS), key=key)
    kept = [(r.text_sha256, r.doc_id) for r in got if r.kept]
    assert len(kept) == len(groups) and dict(kept) == keep


def test_runs_of_many_partitions_merge_to_one_entry(spark):
    runs = exact_copies.digest_runs(spark.range(5000).select("id", F.format_string("t%d", F.col("id") % 700).alias("text")), "id", "text")
    spread = runs.withColumn("holder", F.pmod(F.xxhash64("id"), F.lit(4096)))
    merged = exact_copies.merge_runs(spread, False).collect()
    assert len(merged) == 700 and sum(r.copies for r in merged) == 5000
    assert {r.stays.id for r in merged} == set(range(700))


def parents(nodes):
    return [sha("".join(nodes[n:n + 8])) for n in range(0, len(nodes), 8)]


def plain_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(parents(levels[-1]))
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        run = level[place // 8 * 8:place // 8 * 8 + 8]
        del run[place % 8]
        found, place = found + run, place // 8
    return found


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def manifest_rows():
    """Trees of 1, 8, 9, 65, 600 and 1100 leaves, one of them without a language; null and empty texts."""
    rows = []
    for lang, size in (("en", 1100), (None, 65), ("de", 1), ("é", 9), ("", 8), ("fr", 600)):
        rows += [(len(rows) + n * 7919 % 100_000, "src" if n % 3 else None, lang, n, None if n % 50 == 1 else "" if n % 50 == 2 else f"Text é {n}") for n in range(size)]
    return rows


def test_proofs_equal_those_of_plain_trees(spark):
    rows = manifest_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").repartition(5)
    received = F.when(F.col("n_chars") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.proved_documents(docs.withColumn("tree", received), {"text": "tree"}).collect()
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    trees = [plain_levels([plain_leaf(r) for r in group]) for group in groups.values()]
    top = plain_levels([levels[-1][0] for levels in trees])
    expected = {}
    for number, (group, levels) in enumerate(zip(groups.values(), trees, strict=True)):
        for place, row in enumerate(group):
            expected[row[0], levels[0][place]] = (levels[-1][0], top[-1][0], sha("".join(siblings(levels, place) + siblings(top, number))))
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in got} == expected
    changed = {plain_leaf(r) for r in rows if r[3] % 4 == 0 and r[4]}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in got)


def test_manifests_of_one_document_and_of_none(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    one = manifest.proved_documents(spark.createDataFrame([(None, None, None, None, None)], schema)).collect()
    assert [(r.leaf, r.root, r.proof_sha256, r.verified) for r in one] == [(sha("-----"), sha("-----"), sha(""), True)]
    assert manifest.proved_documents(spark.createDataFrame([], schema)).isEmpty()


def test_missing_nodes_are_the_least_that_reach_the_root():
    assert manifest.missing_nodes(np.arange(8), 8) == []
    assert manifest.missing_nodes(np.array([1, 2]), 10) == [(0, 0), *((0, n) for n in range(3, 8)), (1, 1)]
    assert manifest.missing_nodes(np.array([9]), 10) == [(0, 8), (1, 0)]


def check_whitening(rows, vectors, dimensions):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    k = min(32, dimensions)
    assert len(rows) == n * k and {r.n for r in rows} == {n}
    whitened = np.zeros((n, k))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(np.square(n * x[r.vec_id] - sums).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    # Whitened coordinates lead back to the components, which the covariance only stretches.
    axes = centred.T @ whitened / n / np.sqrt(values[:k])
    assert np.abs(covariance @ axes - axes * values[:k]).max() < 1e-11 * values[0]
    assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-10
    assert np.abs(whitened.T @ whitened / n - np.eye(k)).max() < 1e-9 and max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("dimensions", [5, 48])
def test_whitened_vectors_equal_a_dense_decomposition(spark, dimensions):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, dimensions)) * np.linspace(1, 4, dimensions)).astype(np.float32).tolist()
    bad = [None, [], [None] * dimensions, [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1), [1.0] * (dimensions + 1)]
    rows = [(n, v, "z") for n, v in enumerate(vectors)] + [(1000 + n, v, "z") for n, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, x string").repartition(4)
    check_whitening(whitening.whiten(table).collect(), vectors, dimensions)


def test_more_dimensions_than_the_search_space_holds():
    rng = np.random.default_rng(2)
    base = rng.standard_normal((500, 200)) * np.linspace(1, 3, 200)
    covariance = base.T @ base / 500
    values, axes = whitening.leading_eigenpairs(lambda v: covariance @ v, 200, 6)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:6], rtol=1e-12)
    assert np.abs(covariance @ axes - axes * values).max() < 1e-12 * values[0]


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(n, [1.5, 2.5]) for n in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).isEmpty() and whitening.whiten(same.where("false")).isEmpty()
    line = spark.createDataFrame([(n, [float(n), 2.0 * n, 1e300]) for n in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
