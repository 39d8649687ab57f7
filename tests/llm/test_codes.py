"""Vector codes equal those of k-means in plain integers that compares every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from carelog.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(part, book):
    gaps = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
    return gaps.index(min(gaps)), min(gaps)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    points = {}
    for key, vector, *_ in sorted(rows, key=lambda r: r[0]):
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(4096 * x) for x in vector]
            width = len(whole) // parts
            points[key] = [whole[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut[p] for cut in list(points.values())[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for cut in points.values():
                members[nearest(cut[p], book)[0]].append(cut[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e], strict=True)]
                        if members[e] else entry for e, entry in enumerate(book)]
    chosen = {key: [nearest(cut[p], books[p]) for p in range(parts)]
              for key, cut in points.items()}
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    return chosen, hashlib.sha256(listed.encode()).hexdigest()


def made_vectors(count, width):
    """Clusters, copies and vectors on a coarse grid, so that many distances are equal."""
    rng = random.Random(count)
    centres = [[rng.randint(-3, 3) / 8 for _ in range(width)] for _ in range(5)]
    rows = []
    for k in range(count):
        vector = [x + rng.choice([0, 0, 0.125, -0.125, rng.gauss(0, 0.1)])
                  for x in rng.choice(centres)]
        rows.append((k * 3, [float(np.float32(x)) for x in vector], rng.choice([1, 2, None]), "x"))
    return rows


@pytest.mark.parametrize("count", [5, 400])
def test_digests_equal_plain_k_means(spark, count):
    rows = made_vectors(count, 16)
    rows += [(2, None, 1, "x"), (4, [None] * 16, 1, "x"), (5, [math.nan] * 16, None, "x"),
             (7, [math.inf] * 16, 2, "x")]
    chosen, digest = plain_codes(rows)
    totals = defaultdict(int)
    for key, _, label, _ in rows:
        totals[label] += sum(gap for _, gap in chosen.get(key, []))
    labels = {r[0]: r[2] for r in rows}
    found = codes.code_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id for r in found} == set(chosen) and len(found) == len(chosen)
    for row in found:
        expected = chosen[row.vec_id]
        assert row.code == "".join(f"{e:02x}" for e, _ in expected)
        assert row.error == sum(gap for _, gap in expected)
        assert row.label_error == totals[labels[row.vec_id]]
        assert row.codebooks_sha256 == digest


def test_any_last_code_leads_to_the_nearest_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-20, 20, (16, 3))
    entries[9] = entries[4]
    points = rng.integers(-30, 30, (3000, 3))
    gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
    for last in (np.zeros(3000, dtype=np.int64), rng.integers(0, 16, 3000), gaps.argmin(axis=1)):
        chosen, least = codes.reassign(points, last, entries)
        assert (chosen == gaps.argmin(axis=1)).all()
        assert (least == gaps.min(axis=1)).all()


def test_odd_rows(spark):
    vectors = [[0.5] * 8, [0.25] * 8, [0.5] * 8, [1.0] * 16, [], [1e30] * 8, [0.5] * 8]
    rows = [(k if k else None, v, None, None) for k, v in enumerate(vectors)]
    found = codes.code_digests(spark.createDataFrame(rows + rows[-1:], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in found) == [
        (0, 0, 0), (1, 0, 0), (2, 0, 0), (6, 0, 0), (6, 0, 0)]
    assert codes.code_digests(spark.createDataFrame([], SCHEMA)).collect() == []
    assert codes.code_digests(spark.createDataFrame(rows[4:5], SCHEMA)).collect() == []
