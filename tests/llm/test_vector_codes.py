"""Vector codes against plain k-means that looks at every point in every round."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from keelson.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds, scale):
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            owned = defaultdict(list)
            for v in cut:
                owned[nearest(v[p], books[p])[1]].append(v[p])
            for j, points in owned.items():
                books[p][j] = [sum(c) // len(points) for c in zip(*points)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors, by_label = [sum(d for d, _ in f) for f in found], defaultdict(int)
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{j:02x}" for _, j in f), e, by_label[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors))


def made_up(n, size, seed):
    """Clustered vectors with ties, copies, a large group of equal ones, and odd values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, size))
    vectors = (centres[rng.integers(0, 5, n)] + rng.normal(0, 0.05, (n, size))).astype("f4").tolist()
    vectors[n // 2:n // 2 + n // 5] = [vectors[0]] * (n // 5)
    rows = [(i, v, [None, 0, 1, 2][i % 4]) for i, v in enumerate(vectors)]
    rows[3], rows[8] = (3, None, 1), (8, [float("nan")] * size, None)
    rows[9], rows[10] = (9, [None] * size, 1), (10, [float("-inf")] + [0.0] * (size - 1), 1)
    return rows


@pytest.mark.parametrize("n, size, parts, entries, scale", [(900, 16, 4, 16, 4096), (400, 8, 8, 5, 10), (20, 8, 2, 16, 3)])
def test_codes_equal_plain_k_means(spark, n, size, parts, entries, scale):
    rows = made_up(n, size, n)
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = vector_codes.compress_vectors(table, parts, entries, 6, scale).collect()
    assert sorted(map(tuple, found)) == plain(rows, parts, entries, 6, scale)


def test_repeated_rows_other_lengths_and_no_rows(spark):
    rows = [(1, [0.5] * 8, None), (1, [0.5] * 8, None), (None, [0.25] * 8, 3), (4, [0.5] * 7, 3), (5, None, 3)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert sorted(str(r["vec_id"]) for r in vector_codes.compress_vectors(table).collect()) == ["1", "1", "None"]
    assert vector_codes.compress_vectors(table.filter("vec_id = 5")).count() == 0


def test_most_points_are_never_looked_at():
    points = np.array([v for _, v, _ in made_up(3000, 4, 7) if v and None not in v and np.isfinite(v).all()])
    points = vector_codes.whole_numbers(points, 4096)
    tree, looked = vector_codes.Balls.build(points), 0
    for _, places, _ in tree.owners(points, points[[5, 50, 500]]):
        looked += len(places)
    assert looked < len(points) / 3
