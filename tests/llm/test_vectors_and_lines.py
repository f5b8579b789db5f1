"""Vector codes, vector clusters and repeated lines against plain versions. All vectors and texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.llm import line_dedup, vector_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, codes string, id string, vector int"


def vectors(n: int, length: int) -> list[tuple]:
    """Vectors around a few centres, many copies of one, repeated rows, missing ids, and columns with clashing names."""
    draw = np.random.default_rng(4)
    found = draw.normal(size=(n, length)) * 0.2 + draw.normal(size=(9, length))[draw.integers(0, 9, n)]
    found[n // 2:n // 2 + n // 3] = found[3]
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 4, "c", "i", 1) for i, v in enumerate(found)]
    return [*rows, rows[5], rows[5], (None, rows[8][1], 2, None, None, None)]


def unusable(length: int) -> list[tuple]:
    bad = [None, [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [0.5] * (length - 4), []]
    return [(10**6 + i, v, 1, "c", "i", 1) for i, v in enumerate(bad)]


def plain_means(points, start, rounds):
    """K-means on whole numbers that compares everything with everything."""
    centres = start.copy()
    for step in range(rounds + 1):
        distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centres[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, distance.min(axis=1), centres


@pytest.mark.parametrize(("n", "entries"), [(900, 40), (12, 40)])
def test_codes_equal_plain_k_means(spark, n, entries):
    rows = vectors(n, 16)
    table = spark.createDataFrame(rows + unusable(16), SCHEMA).repartition(4)
    found, books = vector_codes.learn_codes(table, carry=("label", "codes") if n < 20 else ("label",), parts=4, entries=entries, scale=64)
    rows.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64).reshape(-1, 4, 4)
    codes, errors = [], 0
    for part in range(4):
        nearest, distance, centres = plain_means(whole[:, part], whole[:entries, part], 4)
        codes.append(nearest)
        errors = errors + distance
        assert (books[part] == centres).all()
    expected = sorted(((r[0], bytes(c.tolist()), int(e)) for r, c, e in zip(rows, np.stack(codes, axis=1), errors)), key=repr)
    assert sorted(((r[0], bytes(r[-2]), r.error) for r in found.collect()), key=repr) == expected


def test_rings_skip_most_comparisons():
    draw = np.random.default_rng(1)
    centres = np.floor(draw.normal(size=(64, 4)) * 4000)
    own = draw.integers(0, 64, 5000)
    points = centres[own] + np.floor(draw.normal(size=(5000, 4)) * 30)
    balls = vector_codes.Balls(centres, np.full(64, np.sqrt(((points - centres[own]) ** 2).sum(axis=1).max())))
    assert sum(map(len, balls.neighbours)) < 64
    assert (balls.assign(points, own)[0] == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    rows = vectors(700, 24)
    table = spark.createDataFrame(rows + unusable(24), SCHEMA).repartition(4)
    found, centroids = vector_clusters.cluster(table, length=24)
    first = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    rows.sort(key=first)
    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64)
    nearest, distance, centres = plain_means(whole, whole[:16], 3)
    assert (centroids == centres).all()
    expected = sorted(((r[0], int(c), int(d)) for r, c, d in zip(rows, nearest, distance)), key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == expected


def test_apexes_bound_distances_and_rule_out_centroids():
    draw = np.random.default_rng(2)
    centres = np.floor(draw.normal(size=(16, 12)) * 100)
    points = centres[draw.integers(0, 16, 3000)] + np.floor(draw.normal(size=(3000, 12)) * 9)
    simplex = vector_clusters.Simplex(np.vstack([points[:1], points[:40]]), 8)
    assert len(simplex.pivots) == 8
    nearest, distance, computed = vector_clusters.nearest_centroids(points, simplex.apexes(points), centres, simplex)
    every = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < 0.3 * every.size


def test_vectors_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.learn_codes(empty)[0].count() == 0
    assert vector_clusters.cluster(empty)[0].count() == 0
    assert vector_codes.learn_codes(spark.createDataFrame(unusable(16)[:5], SCHEMA), parts=5)[0].count() == 0


LINES = ["Read more about this", "  read MORE about this\t", "Ünlü bir satır", "ünlü bir satır", "short", "tiny\r", "", "x" * 10,
         "é" * 9, "é" * 10, "All rights reserved by the made-up press"]


def line_documents() -> list[tuple]:
    pick = random.Random(6)
    texts = ["\n".join(pick.choices(LINES, k=pick.randrange(1, 30)) + [f"own line {i} of the text"]) for i in range(150)]
    texts += [None, "", "\n\n", LINES[0], "\n".join(LINES * 400)]
    rows = [(i * 2, t, "k", "v", 1) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows


def test_repeated_lines_equal_brute_force(spark):
    rows = line_documents()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    owner = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(doc, owner.get(key(line), doc))
    expected = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, keep string, id string, version int").repartition(7)
    found = line_dedup.thinned(documents, line_dedup.line_keeps(documents)).select("document.doc_id", "thinned.*").collect()
    assert sorted((r[0], r[1], r[2], r[3].decode()) for r in found) == sorted(expected)


def test_a_line_that_fills_many_tasks_keeps_one_document(spark):
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same line everywhere\nshort").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = line_dedup.thinned(documents, line_dedup.line_keeps(documents))
        assert [tuple(r) for r in found.where("thinned.n_dropped = 0").select("document.doc_id").collect()] == [(0,)]
        assert found.count() == 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_rows_and_missing_ids_of_lines(spark):
    same = "a line that is long enough\nand another one like it"
    rows = [(1, same), (1, same), (1, same + "\n"), (None, same), (None, "a line that is long enough"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.thinned(documents, line_dedup.line_keeps(documents)).select("document.*", "thinned.n_dropped").collect()
    lost = {(r.doc_id, r.text): r.n_dropped for r in found}
    assert len(found) == 6 and {lost[(1, same)], lost[(1, same + "\n")]} == {0, 2}
    assert lost[(None, same)] == 2 and lost[(None, "a line that is long enough")] == 1 and lost[(None, None)] == 0
    assert line_dedup.line_keeps(documents.limit(0)).count() == 0
