"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, place string"


def vectors(n: int = 900, noise: float = 0.4) -> list[tuple]:
    """Made-up vectors in a few clusters, with repeated, missing, short, constant and unusable ones."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[rng.integers(5)] + noise * rng.normal(size=6)).astype(np.float32).tolist(), int(rng.integers(4))) for i in range(n)]
    rows += [(n + i, rows[i % 7][1], i % 4) for i in range(200)]  # very common vectors
    rows += [(None, rows[0][1], 1), (5000, None, 1), (5010, rows[0][1], None), (5020, [1.0, math.nan], 1), (5030, [math.inf], 1), (5040, [1.0, None], 2),
             (5050, [0.5, 0.25], 1), (5060, [], 2), (10, rows[3][1], 2), (10, rows[3][1], 2)]
    return [(*r, "own", "own") for r in rows]


def plain(rows: list[tuple], every: int, k: int) -> list[tuple]:
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    ids, label = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    x = np.array([[math.floor(256 * v) for v in r[1]] + [0] * (6 - len(r[1])) for r in usable])
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = np.lexsort([ids, -score])
        for p in [i for i in order if label[i] == label[a] and i != a][:k]:
            fit = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:k]
            out += [(int(ids[a]), int(ids[p]), r + 1, int(ids[i]), int(score[p]), int(score[i])) for r, i in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, small):
    if small:  # many blocks, ranges, chunks and groups of zone maps
        for name, value in (("BLOCK_ROWS", 16), ("SHELF_ROWS", 200), ("CHUNK_ROWS", 30), ("ZONES_AT_ONCE", 20)):
            monkeypatch.setattr(hn, name, value)
    rows = vectors()
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 5)


def test_zone_maps_leave_blocks_unread(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    store = hn.store_blocks(spark.createDataFrame(vectors(noise=0.05), SCHEMA).withColumn("label", F.lit(1)), F.col("vec_id") == 20)
    read = []
    written = hn.cut_lineage
    monkeypatch.setattr(hn, "cut_lineage", lambda df, purpose: read.append(df := written(df, purpose)) or df)
    hn.search(store, hn.take_anchors(store, 5), 5, same_label=True)
    assert 0 < read[-1].count() < store.rows.count() / 2


def test_the_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        side = 1 << bits
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dimensions), axis=-1).reshape(-1, dimensions)
        index = hn.hilbert_index(cells, bits)
        assert sorted(index) == list(range(side**dimensions))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_in_a_box():
    rng = np.random.default_rng(1)
    inside, anchors = rng.integers(-50, 50, (40, 5)), rng.integers(-50, 50, (7, 5))
    least, most = hn.score_bounds(anchors, inside.min(0)[None], inside.max(0)[None])
    scores = anchors @ inside.T
    assert (least <= scores).all() and (scores <= most).all()


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
