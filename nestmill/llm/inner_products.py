"""Exact maximum inner product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Buckets are scanned by descending norm. A
query's current k-th best score, divided by its norm and the bucket's maximum norm, is the minimum
cosine similarity a candidate needs. If this threshold exceeds 1, the query terminates early. If it
is high, a few coordinates of the unit vectors prune most candidates; if it is low, only norm-based
pruning applies. Exact inner products are computed for the remaining candidates.

Spark partitions the candidates, sorted by norm, into shards and the queries into blocks. Each task
processes a tile: one shard and one block. The shard with the largest norms is searched first to
get a lower bound per query, so a query is sent only to shards that can still meet its bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from nestmill.llm.batches import sizes_to_offsets, expand_ranges
from nestmill.llm.steps import materialize
from nestmill.operators.numbering import number_rows
from nestmill.operators.skew import join_skewed
from nestmill.session import register_pickle_by_value

# Bucket size limits, and the fraction of a bucket's maximum norm below which a new bucket starts.
MAX_BUCKET = 1_024
MIN_BUCKET = 32
LENGTH_SHARE = 0.9

# Coordinate pruning uses this many of a query's largest coordinates, above this cosine threshold.
FOCUS_COORDINATES, MIN_PRUNING_COSINE = 8, 0.8

# Relax bounds by this tolerance so that rounding errors never prune a tied candidate.
_SCORE_TOLERANCE = 1e-6

_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or any component is null or not finite.
    """
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    shard_size: int = 16_384,
    block_size: int = 1_024,
) -> DataFrame:
    """Return the top k candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ranks start at 1, and ties go to the
    smaller id. ``exclude_self`` skips the candidate with the same id as the query. Rows with a null
    id, vector or component are dropped, and ids are deduplicated by keeping the lexicographically
    greatest vector. Vectors with fewer dimensions are zero-padded. Raises ``OverflowError`` if an
    inner product might not fit in 64 bits.
    """
    queries = materialize(_prepare_vectors(queries))
    candidates = _prepare_vectors(candidates)
    shards = number_rows(candidates, [desc("length"), "vec_id"], "number")
    shards = shards.withColumn("shard", expr(f"(number - 1) div {shard_size}")).drop(
        "number"
    )
    max_norms = materialize(
        shards.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    n_shards = max_norms.count()
    n_blocks = queries.count() // block_size + 1
    queries = queries.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))

    def search_shards(probes: DataFrame) -> DataFrame:
        tiles = materialize(probes.select("shard", "block").distinct())
        register_pickle_by_value()
        return (
            probes.groupBy("shard", "block")
            .cogroup(join_skewed(shards, tiles, "shard").groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _search_tile(block, shard, k, exclude_self),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )

    initial_columns = {
        "shard": lit(0).cast("bigint"),
        "bound": lit(None).cast("bigint"),
    }
    initial_top_k = materialize(
        _rank_top_k(search_shards(queries.withColumns(initial_columns)), k)
    )
    if n_shards < 2:
        return initial_top_k
    bounds = initial_top_k.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    probes = queries.join(bounds, "vec_id", "left").withColumn(
        "shard", explode(sequence(lit(1).cast("bigint"), lit(n_shards - 1)))
    )
    max_score = col("length") * col("longest") * (1 + _SCORE_TOLERANCE)
    can_improve = col("bound").isNull() | (max_score >= col("bound"))
    probes = join_skewed(probes, max_norms, "shard").where(can_improve)
    return _rank_top_k(search_shards(probes).unionByName(initial_top_k.drop("rank")), k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = (
        df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
        .where(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return vectors.withColumn("length", sqrt(squared_norm))


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


class _Vectors:
    """A table of vectors as a zero-padded matrix, with their ids, norms and unit vectors."""

    def __init__(self, table: pa.Table, n_dims: int, kind: type) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        vectors = table["vector"].combine_chunks()
        self.matrix = np.zeros((len(table), n_dims), kind)
        self.matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten()
        )
        self.directions = self.matrix / self.lengths.clip(1)[:, None]


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """For each query in a block, return the shard's top k candidates that meet its lower bound."""
    if not len(shard):
        return pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
    shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    max_score = (
        pc.max(block["length"]).as_py()
        * shard["length"][0].as_py()
        * (1 + _SCORE_TOLERANCE)
    )
    if max_score >= 2**63:
        raise OverflowError(
            "the inner products do not fit 64 bits; quantize with a smaller scale"
        )
    # Doubles multiply much faster, and are exact while every sum stays below 2**53.
    dtype = np.float64 if max_score < 2**53 else np.int64

    queries = _Vectors(block, n_dims, dtype)
    bounds = block["bound"].fill_null(_NO_SCORE).to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    for start, stop in _bucket_ranges(shard["length"].to_numpy()):
        bucket = _Vectors(shard[start:stop], n_dims, dtype)
        query_rows, candidate_rows, scores = _search_bucket(queries, bounds, bucket)
        matches = np.stack(
            [query_rows, bucket.ids[candidate_rows], scores.astype(np.int64)]
        )
        if exclude_self:
            matches = matches[:, matches[1] != queries.ids[query_rows]]
        top_k = _keep_top_k(np.hstack([top_k, matches]), k, bounds)
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _bucket_ranges(norms: np.ndarray) -> list[tuple[int, int]]:
    buckets, start = [], 0
    while start < len(norms):
        has_similar_norm = (
            norms[start : start + MAX_BUCKET] >= LENGTH_SHARE * norms[start]
        )
        buckets.append(
            (start, start := start + max(int(has_similar_norm.sum()), MIN_BUCKET))
        )
    return buckets


def _search_bucket(
    queries: _Vectors, bounds: np.ndarray, bucket: _Vectors
) -> list[np.ndarray]:
    """Return query rows, candidate rows and scores for pairs that meet the query's lower bound."""
    max_scores = queries.lengths * bucket.lengths[0] * (1 + _SCORE_TOLERANCE)
    is_active = max_scores >= bounds
    use_coordinate_pruning = bounds > MIN_PRUNING_COSINE * max_scores

    query_rows = np.flatnonzero(is_active & ~use_coordinate_pruning)
    min_norm = np.min(
        bounds[query_rows] / queries.lengths[query_rows].clip(1), initial=np.inf
    )
    n_candidates = np.count_nonzero(bucket.lengths * (1 + _SCORE_TOLERANCE) >= min_norm)
    scores = queries.matrix[query_rows] @ bucket.matrix[:n_candidates].T
    score_rows, candidate_rows = np.nonzero(scores >= bounds[query_rows, None])
    matches = [
        (query_rows[score_rows], candidate_rows, scores[score_rows, candidate_rows])
    ]

    for row in np.flatnonzero(is_active & use_coordinate_pruning):
        max_cosines = _cosine_upper_bounds(queries.directions[row], bucket.directions)
        candidate_rows = np.flatnonzero(
            max_cosines * queries.lengths[row] * bucket.lengths >= bounds[row]
        )
        scores = bucket.matrix[candidate_rows] @ queries.matrix[row]
        is_match = scores >= bounds[row]
        matches.append(
            (np.full(is_match.sum(), row), candidate_rows[is_match], scores[is_match])
        )
    return [np.concatenate(column) for column in zip(*matches)]


def _cosine_upper_bounds(query: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    """Return an upper bound on each candidate's cosine similarity to the query.

    Uses the exact product on the query's largest coordinates and Cauchy-Schwarz on the rest.
    """
    top_dims = np.argsort(-np.abs(query))[:FOCUS_COORDINATES]
    query_coords = query[top_dims]
    vector_coords = unit_vectors[:, top_dims]
    residual = np.abs(
        (1 - query_coords @ query_coords)
        * (1 - np.einsum("ij,ij->i", vector_coords, vector_coords))
    )
    return vector_coords @ query_coords + np.sqrt(residual) + _SCORE_TOLERANCE


def _keep_top_k(matches: np.ndarray, k: int, bounds: np.ndarray) -> np.ndarray:
    """Return the top k (query row, id, score) columns per query.

    Tightens ``bounds`` in place for queries with at least k matches.
    """
    matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
    counts = np.bincount(matches[0], minlength=len(bounds))
    offsets = sizes_to_offsets(counts)[:-1]
    bounds[counts >= k] = matches[2, offsets[counts >= k] + k - 1]
    return matches[:, expand_ranges(offsets, np.minimum(counts, k))]
