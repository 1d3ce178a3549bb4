"""Connected components of records linked directly or transitively by shared tokens."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from nestmill.columns import top_level_column
from nestmill.operators.skew import join_skewed
from nestmill.session import register_pickle_by_value
from nestmill.storage import stage

# Approximate number of members per salt bucket when spreading a hub's edges across tasks.
HOLDERS_PER_LANE = 2_000


def connected_groups(df: DataFrame, member: str, token: str) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for each member connected to at least one other.

    ``group_id`` is the smallest member of the connected component.

    Each iteration links the members sharing a token to a single hub rather than pairwise, so a
    token shared by n members produces O(n) edges. Each task merges its edges into local
    components; a member found in several components becomes the token that links them in the next
    iteration. Components are labeled by a randomly ranked member, which contracts paths by a
    constant factor per iteration, so the iteration count is logarithmic in the longest path
    length (Bögeholz, Brand and Todor, ICDE 2020).
    """
    pairs = df.select(
        top_level_column(member).alias("member"), top_level_column(token).alias("token")
    ).dropna()
    levels = []
    for iteration in count():
        hubs = stage(_select_hubs(pairs))
        if levels and hubs.isEmpty():
            break
        edges = join_skewed(pairs, hubs, "token").where(col("member") != col("hub"))
        levels.append(stage(_merge_local_components(edges, seed=iteration)))
        pairs = levels[-1].select(
            col("piece").alias("member"), col("member").alias("token")
        )

    labels = None
    for components in reversed(levels):
        level_labels = components.groupBy("member").agg(F.min("piece").alias("label"))
        if labels is not None:
            level_labels = join_skewed(
                level_labels,
                labels.toDF("label", "merged"),
                "label",
                keep_unmatched=True,
            )
            level_labels = level_labels.select(
                "member", coalesce("merged", "label").alias("label")
            )
        labels = stage(level_labels)
    groups = labels.groupBy("label").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(labels, stage(groups), "label").select(
        col("member").alias(member), "group_id", "group_size"
    )


def _select_hubs(pairs: DataFrame) -> DataFrame:
    """Return the ``hub`` (smallest member) and salt bucket count (``lanes``) per shared token."""
    token_stats = pairs.groupBy("token").agg(
        F.min("member").alias("hub"),
        F.max("member").alias("far"),
        ceil(F.count("*") / HOLDERS_PER_LANE).alias("lanes"),
    )
    return token_stats.where(col("hub") != col("far")).drop("far")


def _merge_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``member`` with its local component (``piece``), once per partition it is in."""
    member, hub = col("member"), col("hub")
    salt = pmod(xxhash64(member), col("lanes"))
    bidirectional_edges = array(
        struct(member.alias("near"), hub.alias("far"), lit(0).alias("lane")),
        struct(hub.alias("near"), member.alias("far"), salt.alias("lane")),
    )
    ranked_edges = (
        edges.select(inline(bidirectional_edges))
        .hint("rebalance", "near", "lane")
        .select("near", "far", xxhash64("near", lit(seed)), xxhash64("far", lit(seed)))
        .toDF("near", "far", "near_rank", "far_rank")
    )
    member_type = edges.schema["member"].dataType
    register_pickle_by_value()
    return ranked_edges.mapInArrow(
        _find_local_components,
        StructType().add("member", member_type).add("piece", member_type),
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find one partition's connected components in memory; rebalancing bounds its size."""
    batches = list(batches)
    if not batches:
        return
    src, dst, src_rank, dst_rank = pa.Table.from_batches(batches).columns
    endpoints = pa.concat_arrays([*src.chunks, *dst.chunks]).dictionary_encode()
    members = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(members), np.int64)
    ranks[codes] = np.concatenate([src_rank.to_numpy(), dst_rank.to_numpy()])
    rank_order = np.argsort(ranks)
    src_ids, dst_ids = np.split(np.argsort(rank_order)[codes], 2)
    members = members.take(rank_order)
    component_labels = members.take(min_reachable_nodes(src_ids, dst_ids, len(members)))
    yield pa.record_batch([members, component_labels], ["member", "piece"])


def min_reachable_nodes(
    src_ids: np.ndarray, dst_ids: np.ndarray, size: int
) -> np.ndarray:
    """Return the smallest node reachable over undirected edges from each node in ``range(size)``."""
    parents = np.arange(size)
    while len(src_ids):
        np.minimum.at(
            parents, np.maximum(src_ids, dst_ids), np.minimum(src_ids, dst_ids)
        )
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        src_ids = parents[src_ids]
        dst_ids = parents[dst_ids]
        crosses_components = src_ids != dst_ids
        src_ids = src_ids[crosses_components]
        dst_ids = dst_ids[crosses_components]
    return parents
