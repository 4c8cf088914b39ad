"""The cluster index: exact matches, and fewer blocks compared where vectors lie in groups."""

from __future__ import annotations

import numpy as np

from farebox.operators.vectors import (
    block_pairs,
    blocks_by_task,
    build_index,
    search_own_blocks,
    top_k_similar,
    usable_vectors,
)


def test_groups_of_vectors_skip_most_blocks_and_lose_no_match(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vecs = np.concatenate([c + 0.05 * rng.normal(size=(40, 16)) for c in centres] + [rng.normal(size=(5, 16))])
    vecs[3] = vecs[90]
    rows = [(i, v.tolist()) for i, v in enumerate(vecs)] + [(900, [1.0, 2.0]), (901, None), (902, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    expected = {(i, r + 1): sims[i, j] for i in range(len(vecs)) for r, j in enumerate(np.argsort(-sims[i])[:4])}
    found = top_k_similar(df, "vec_id", "embedding", 4, block_rows=25).collect()
    assert {(r.query_id, r["rank"]) for r in found} == set(expected)
    assert all(abs(r.similarity - expected[r.query_id, r["rank"]]) < 1e-12
               and abs(r.similarity - sims[r.query_id, r.match_id]) < 1e-12 for r in found)

    index = build_index(usable_vectors(df, "vec_id", "embedding"), block_rows=25)
    blocks = index.rows.select("dim", "block").distinct().count()
    assert block_pairs(index, search_own_blocks(index, 4)).count() < blocks * (blocks - 1) / 2 / 2


def test_a_block_travels_once_for_several_pairs(spark):
    pairs = {(a, b) for b in range(16) for a in range(b)}
    tasks = blocks_by_task(spark.createDataFrame([(8, *p) for p in pairs], "dim int, a long, b long")).collect()
    met = [(r.block, other) for r in tasks for other in r.meets]
    assert len(met) == len(pairs) and set(met) == pairs
    assert len(tasks) <= len(pairs) * 2 / 3
