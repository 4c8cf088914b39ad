"""Exact k-nearest-neighbour search by cosine similarity, over a cluster index.

Every vector joins the cluster of the nearest of a few hundred centres, and clusters are cut
into blocks of about ``block_rows``.  A block is first searched by itself, which gives each
vector a similarity that its k-th best match must reach.  By the triangle inequality no vector
of a cluster is nearer to a query than the cluster's centre is, less the cluster's radius; so
only blocks of clusters that could still hold a better match are compared.  Two blocks meet
once, for both directions, as one NumPy matrix product.  A task gets a few blocks to compare with
a few others, so a block travels once for several pairs, and only the ``k`` best matches of each
vector leave the task.

How much is skipped depends on the data: vectors that lie in groups leave few pairs of blocks,
evenly spread ones need them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import new_run_dir

BLOCK_ROWS = 2048  # vectors per block: two blocks and their score matrix fit in one task
BLOCKS_TOGETHER = 4  # neighbouring blocks that travel to a task together
MOST_CENTRES = 256  # centres of each vector length; they travel with every task
_ROUNDING = 1e-6  # distances are compared with this much to spare

_PLACED = "vec_id long, vec array<double>, dim int, cluster int, distance double"
_CANDIDATES = "query_id long, match_id long, similarity double"
_OWN = f"{_CANDIDATES}, dim int, block long, reaches int"


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors taking part: no NULL vector, no NULL element, non-zero norm."""
    vec = F.col(vec_col)
    ok = (vec.isNotNull() & ~F.exists(vec, lambda x: x.isNull())
          & F.exists(vec, lambda x: x != 0))
    return df.filter(ok).select(F.col(id_col).cast("long").alias("vec_id"),
                                F.transform(vec, lambda x: x.cast("double")).alias("vec"),
                                F.size(vec).alias("dim"))


def _cosines(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    return (q @ t.T) / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(t, axis=1))


def _distances(similarity: np.ndarray) -> np.ndarray:
    """Distances between vectors of length 1 with the given similarities."""
    return np.sqrt(np.maximum(0, 2 - 2 * similarity))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.vstack(rows["vec"].to_numpy()).astype(np.float64)


def _best(sims: np.ndarray, q_ids: np.ndarray, t_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar targets of every query; ties go to the smaller id."""
    sims = np.where(q_ids[:, None] == t_ids[None, :], -np.inf, sims)  # a vector never matches itself
    keep = min(k, sims.shape[1])
    least = -np.partition(-sims, keep - 1, axis=1)[:, keep - 1]
    at_q, at_t = np.nonzero((sims >= least[:, None]) & np.isfinite(sims))
    order = np.lexsort((t_ids[at_t], -sims[at_q, at_t], at_q))
    at_q, at_t = at_q[order], at_t[order]
    best = np.arange(at_q.size) - np.searchsorted(at_q, at_q) < keep  # ties beyond k go
    at_q, at_t = at_q[best], at_t[best]
    return pd.DataFrame({"query_id": q_ids[at_q], "match_id": t_ids[at_t], "similarity": sims[at_q, at_t]})


@dataclass(frozen=True)
class ClusterIndex:
    """Stored vectors with their blocks, and the centres and radii of every vector length."""

    rows: DataFrame
    centres: dict[int, np.ndarray]
    radii: dict[int, np.ndarray]


def _stored(df: DataFrame, step: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_index(vecs: DataFrame, block_rows: int = BLOCK_ROWS, most_centres: int = MOST_CENTRES) -> ClusterIndex:
    """Place ``vec_id, vec, dim`` in clusters and blocks.

    The centres are vectors of the table, one for each block that its length fills and at most
    ``most_centres``, chosen by a hash of their ids.
    """
    counts = vecs.groupBy("dim").agg(F.ceil(F.count("*") / block_rows).alias("wanted"))
    by_hash = Window.partitionBy("dim").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = vecs.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= most_centres) \
        .join(counts, "dim").filter("place <= wanted").select("dim", "vec").toPandas()
    centres = {int(dim): _matrix(rows) for dim, rows in chosen.groupby("dim")}

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for dim, rows in part.groupby("dim"):
                away = _distances(_cosines(_matrix(rows), centres[int(dim)]))
                yield rows.assign(cluster=away.argmin(axis=1), distance=away.min(axis=1))

    placed = _stored(vecs.mapInPandas(place, _PLACED), "placed-vectors")
    clusters = placed.groupBy("dim", "cluster").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / block_rows).alias("parts"))
    radii = {dim: np.full(len(c), -np.inf) for dim, c in centres.items()}
    for r in clusters.collect():  # at most most_centres rows per vector length
        radii[r.dim][r.cluster] = r.radius
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    blocks = placed.join(clusters.select("dim", "cluster", "parts"), ["dim", "cluster"]) \
        .withColumn("block", part * most_centres + F.col("cluster"))
    return ClusterIndex(blocks.select("dim", "cluster", "block", "vec_id", "vec"), centres, radii)


def search_own_blocks(index: ClusterIndex, k: int) -> DataFrame:
    """Each vector's ``k`` best matches in its own block, and the clusters the block must also see.

    A row holds either a match or, as ``reaches``, a cluster that may hold a better match for one
    of the block's vectors.
    """
    centres, radii = index.centres, index.radii

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        dim, block, ids, vecs = int(rows["dim"].iloc[0]), rows["block"].iloc[0], rows["vec_id"].to_numpy(), _matrix(rows)
        found = _best(_cosines(vecs, vecs), ids, ids, k)
        matches = found.groupby("query_id")["similarity"]
        kth = matches.min().where(matches.size() >= k, -1.0).reindex(ids, fill_value=-1.0).to_numpy()
        nearest = _distances(_cosines(vecs, centres[dim])) - radii[dim]
        reached = np.flatnonzero((nearest <= _distances(kth)[:, None] + _ROUNDING).any(axis=0))
        return pd.concat([found, pd.DataFrame({"reaches": reached})]).assign(dim=dim, block=block).astype(
            {"query_id": "Int64", "match_id": "Int64", "reaches": "Int32"}) \
            .reindex(columns=["query_id", "match_id", "similarity", "dim", "block", "reaches"])

    return _stored(index.rows.groupBy("dim", "block").applyInPandas(search, _OWN), "own-block-matches")


def block_pairs(index: ClusterIndex, own: DataFrame) -> DataFrame:
    """``dim, a, b``: the pairs of different blocks that must be compared, each once."""
    blocks = index.rows.select("dim", F.col("cluster").alias("reaches"), F.col("block").alias("other")).distinct()
    return own.filter("reaches is not null").join(blocks, ["dim", "reaches"]).filter("block <> other") \
        .select("dim", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).distinct()


def blocks_by_task(pairs: DataFrame) -> DataFrame:
    """``dim, near_a, near_b, block, meets``: the blocks of every task, and those each is compared with there."""
    task = ["dim", *[F.floor(F.col(c) / BLOCKS_TOGETHER).alias(f"near_{c}") for c in ("a", "b")]]
    sides = F.array(F.struct(F.col("a").alias("block"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("block"), F.lit(None).cast("long").alias("other")))
    return pairs.select(*task, F.explode(sides).alias("p")) \
        .groupBy("dim", "near_a", "near_b", "p.block").agg(F.collect_set("p.other").alias("meets"))


def top_k_similar(df: DataFrame, id_col: str, vec_col: str, k: int,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every usable vector, its ``k`` most similar other vectors of the same length.

    Output: query_id, rank (1 = most similar; ties by smaller match_id),
    match_id, similarity.
    """
    index = build_index(usable_vectors(df, id_col, vec_col), block_rows)
    own = search_own_blocks(index, k)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = {b: (r["vec_id"].to_numpy(), _matrix(r), r["meets"].iloc[0]) for b, r in rows.groupby("block")}
        found = []
        for ids, vecs, meets in blocks.values():
            for other_ids, other_vecs, _ in map(blocks.get, meets):
                sims = _cosines(vecs, other_vecs)
                found += [_best(sims, ids, other_ids, k), _best(sims.T, other_ids, ids, k)]
        return pd.concat(found).sort_values(["similarity", "match_id"], ascending=[False, True]) \
            .groupby("query_id").head(k)

    met = blocks_by_task(block_pairs(index, own))
    others = met.join(index.rows, ["dim", "block"]).groupBy("dim", "near_a", "near_b") \
        .applyInPandas(compare, _CANDIDATES)
    candidates = own.filter("query_id is not null").select("query_id", "match_id", "similarity").union(others)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("match_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "match_id", "similarity")
