"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are collapsed into one weighted text, and texts that share no MinHash band with
any other are filtered out. The rest are grouped by shared LSH buckets under a blocking key
(``home``) and partitioned into *blocks* of bounded size. Each task processes a *tile*: two blocks
with a bucket in common. A pair of texts belongs to only one tile, so it is compared once however
many bands it shares. A pair of similar texts is called a *link*.

A very large group of near-duplicates would still have quadratic cost. Its *core* consists of the
texts very close to the centroid, the shingles that most of the group has. An overlap bound
guarantees that all core texts are similar to each other, so their links are counted without
generating pairs, and tiles only compare the core with the remaining texts.

Throughout this module, texts without words match nothing and rows with a null id are dropped. Rows
that share an id are deduplicated by keeping the text with the smallest hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from nestmill.columns import top_level_column, unique_column_name
from nestmill.llm.batches import map_slices, sum_by_row, make_text_udf, as_valid_utf8
from nestmill.llm.minhash import SimilarityConfig
from nestmill.llm.steps import materialize
from nestmill.operators.groups import connected_groups, min_reachable_nodes
from nestmill.operators.skew import join_skewed
from nestmill.session import register_pickle_by_value

# Target number of texts per block; blocks hold fewer if they reach the target size in bytes.
BLOCK_TEXTS, BLOCK_BYTES = 400, 2 << 20

_TileResultFn = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents, returning ``class_id`` and ``n_links`` for each ``doc_id``.

    ``class_id`` is the smallest id in the document's connected component. ``n_links`` counts the
    other documents similar to it, including exact duplicates.
    """
    return _assign_classes(docs, similarity).drop("version")


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a mapping from documents to texts.

    A text is identified by the smallest id among its exact duplicates. The first DataFrame has
    ``left_id`` < ``right_id`` and their ``jaccard``; the second has ``doc_id`` and ``text_id``.
    """
    sketches, texts = _compute_sketches(docs, similarity)
    entries = _shared_buckets(texts, similarity)
    schema = "left_id bigint, right_id bigint, jaccard double"
    pairs = _similarity_join(
        _assign_blocks(docs, texts, entries),
        entries,
        similarity,
        _build_pair_table,
        schema,
    )
    doc_to_text = join_skewed(
        sketches, texts.selectExpr("digest", "doc_id AS text_id"), "digest"
    )
    return pairs, doc_to_text.select("doc_id", "text_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, unchanged."""
    *join_keys, row_number_col = (
        unique_column_name(docs, name) for name in ("id", "version", "number")
    )
    representatives = _assign_classes(docs, similarity).where("doc_id = class_id")
    representatives = materialize(
        representatives.select("doc_id", "version").toDF(*join_keys)
    )
    # Use plain columns as keys so that the join and the window share one shuffle of the texts.
    return (
        docs.withColumns(dict(zip(join_keys, _row_key_columns())))
        .join(representatives.hint("shuffle_hash"), join_keys)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(join_keys).orderBy(join_keys)),
        )
        .where(top_level_column(row_number_col) == 1)
        .drop(*join_keys, row_number_col)
    )


def _row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches, texts = _compute_sketches(docs, similarity)
    entries = _shared_buckets(texts, similarity)
    blocks = _split_off_cores(_assign_blocks(docs, texts, entries), similarity)
    schema = "doc_id bigint, n_links bigint, root bigint"
    tile_counts = _similarity_join(
        blocks, entries, similarity, _count_tile_links, schema
    )
    link_counts = materialize(tile_counts.unionByName(_count_core_links(blocks)))
    # Components are already resolved per tile; only texts with several roots merge them further.
    components = materialize(connected_groups(link_counts, "root", "doc_id"))
    aggs = F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    totals = join_skewed(
        link_counts.groupBy("doc_id").agg(*aggs),
        components,
        "root",
        keep_unmatched=True,
    )
    text_classes = texts.join(totals, "doc_id", "left").select(
        "digest",
        coalesce("group_id", "root", "doc_id").alias("class_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    doc_digests = sketches.select("doc_id", "version", "digest")
    text_classes = text_classes.where("n_links > 0")
    return join_skewed(doc_digests, text_classes, "digest", keep_unmatched=True).select(
        "doc_id",
        "version",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return sketches per document, and sketches per distinct text with a ``copies`` count."""
    sketch_udf = make_text_udf(
        similarity.sketch, "digest binary, signature binary", 256 << 10
    )
    row_sketches = docs.where(col("doc_id").isNotNull()).select(
        *_row_key_columns(),
        octet_length("text").alias("size"),
        sketch_udf(as_valid_utf8()).alias("sketch"),
    )
    min_row = F.min(
        struct("version", "size", "sketch.digest", "sketch.signature")
    ).alias("one")
    sketches = materialize(
        row_sketches.groupBy("doc_id").agg(min_row).select("doc_id", "one.*")
    )
    min_row = F.min(struct("doc_id", "version", "size", "signature")).alias("one")
    by_digest = sketches.dropna(subset="digest").groupBy("digest")
    texts = by_digest.agg(min_row, count("*").alias("copies"))
    return sketches, materialize(texts.select("digest", "one.*", "copies"))


def _similarity_join(
    blocks: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    result_fn: _TileResultFn,
    schema: str,
) -> DataFrame:
    """Find the similar pairs in each tile and apply ``result_fn`` to the tile and its pairs."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("block", "ascending"), ("doc_id", "ascending")]
        ).combine_chunks()
        block_ids = tile["block"].to_numpy()
        side_rows = [
            np.flatnonzero(block_ids == tile[side].to_numpy())
            for side in ("left", "right")
        ]
        links = similarity.links(
            tile["text"].chunk(0), tile["signature"].chunk(0), *side_rows
        )
        return result_fn(tile, *links)

    register_pickle_by_value()
    block_id = xxhash64("home", "part").alias("block")
    rows = blocks.select("doc_id", "text", "copies", "signature", block_id)
    tile_rows = rows.join(_tiles(entries, blocks), "block")
    return tile_rows.groupBy("left", "right").applyInArrow(process_tile, schema)


def _shared_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``count`` for LSH buckets with more than one text."""
    band_bytes = 4 * similarity.band_size
    bucket = xxhash64(
        "band", substr("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    bands = explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    entries = texts.withColumn("band", bands).select("doc_id", bucket.alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    return materialize(join_skewed(entries, shared_buckets, "bucket"))


def _assign_blocks(docs: DataFrame, texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each text that shares a bucket to a block, identified by ``home`` and ``part``.

    A text's blocking key, ``home``, is the largest bucket of any text it shares a bucket with. This
    gives a whole group of near-duplicates the same key.
    """
    largest_bucket = F.max(struct("count", "bucket")).over(Window.partitionBy("doc_id"))
    max_key = F.max("home").alias("home")
    bucket_keys = (
        entries.withColumn("home", largest_bucket).groupBy("bucket").agg(max_key)
    )
    blocking_keys = (
        join_skewed(entries, bucket_keys, "bucket").groupBy("doc_id").agg(max_key)
    )
    keyed_texts = texts.drop("digest").join(
        blocking_keys.withColumn("home", col("home.bucket")), "doc_id"
    )
    assignments = _partition_buckets(keyed_texts).hint("shuffle_hash")
    blocks = docs.select(*_row_key_columns(), as_valid_utf8()).join(
        assignments, ["doc_id", "version"]
    )
    return materialize(blocks.distinct()).withColumn("is_core", lit(False))


def _partition_buckets(keyed_texts: DataFrame) -> DataFrame:
    """Add ``n_parts``, the blocks needed per blocking key, and the hash partition ``part``."""
    keyed_texts = materialize(keyed_texts)
    n_parts = ceil(greatest(count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES))
    with_n_parts = join_skewed(
        keyed_texts, keyed_texts.groupBy("home").agg(n_parts.alias("n_parts")), "home"
    )
    return with_n_parts.withColumn("part", pmod(xxhash64("doc_id"), "n_parts"))


def _split_off_cores(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Move the core of each multi-block group to its own blocking key and flag it ``is_core``.

    The centroid comes from the group's first block. It affects the size of the core, but never
    which texts are linked.
    """
    large_groups = blocks.where("n_parts > 1")
    if large_groups.isEmpty():
        return blocks

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = similarity.centre(block["text"].combine_chunks())
        return pa.table({"home": block["home"][:1], "centre": [centroid]})

    def flag_core_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_core = similarity.is_central(batch["text"], batch["centre"])
        return batch.select(["doc_id", "size", "home"]).append_column(
            "is_core", is_core
        )

    register_pickle_by_value()
    first_blocks = large_groups.where("part = 0").select("home", "text").groupBy("home")
    centroids = materialize(
        first_blocks.applyInArrow(compute_centroid, "home bigint, centre binary")
    )
    rows = large_groups.select("doc_id", "size", "home", "text")
    rows = join_skewed(rows, centroids, "home", keep_unmatched=True)
    flagged = map_slices(
        rows, flag_core_texts, "doc_id bigint, size int, home bigint, is_core boolean"
    )
    assignments = _partition_buckets(
        flagged.withColumn("home", xxhash64("home", "is_core"))
    )
    contents = large_groups.select("doc_id", "text", "copies", "signature")
    reassigned = materialize(contents.join(assignments.hint("shuffle_hash"), "doc_id"))
    return blocks.where("n_parts = 1").select(reassigned.columns).union(reassigned)


def _count_core_links(blocks: DataFrame) -> DataFrame:
    """Count each text's links within its core, weighted by ``copies``.

    ``root`` is the smallest id in the core.
    """
    cores = blocks.where("is_core").select("doc_id", "copies", "home")
    totals = cores.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("doc_id").alias("root")
    )
    with_totals = join_skewed(cores, totals, "home")
    return with_totals.selectExpr("doc_id", "total - copies AS n_links", "root")


def _tiles(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that share a bucket, one row per ``block``.

    The blocks of a core are treated as a single range, which is never paired with itself.
    """
    block_ranges = blocks.selectExpr(
        "doc_id",
        """struct(
            home, is_core, if(is_core, 0, part) AS low, if(is_core, n_parts - 1, part) AS high
        ) AS party""",
    )
    ranges_by_bucket = (
        entries.join(block_ranges, "doc_id").select("bucket", "party").distinct()
    )
    range_pairs = (
        ranges_by_bucket.join(
            ranges_by_bucket.withColumnRenamed("party", "other"), "bucket"
        )
        .where("party != other OR NOT party.is_core")
        .select("party", "other")
        .distinct()
    )

    def explode_block_ids(block_range: Column) -> Column:
        parts = sequence(block_range["low"], block_range["high"])
        return explode(
            transform(parts, lambda part: xxhash64(block_range["home"], part))
        )

    return (
        range_pairs.select(explode_block_ids(col("party")).alias("block"), "other")
        .select("block", explode_block_ids(col("other")).alias("other"))
        .selectExpr(
            "block",
            "least(block, other) AS `left`",
            "greatest(block, other) AS `right`",
        )
    )


def _build_pair_table(
    tile: pa.Table, first: np.ndarray, second: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    left, right = np.sort(tile["doc_id"].to_numpy()[np.stack([first, second])], axis=0)
    return pa.table({"left_id": left, "right_id": right, "jaccard": jaccard})


def _count_tile_links(
    tile: pa.Table, first: np.ndarray, second: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Count each text's links within a tile, weighted by ``copies``, omitting unlinked texts.

    ``root`` is the smallest id in the text's connected component within the tile.
    """
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = sum_by_row(
        np.append(first, second), copies[np.append(second, first)], len(ids)
    )
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = sorted_ids[
        min_reachable_nodes(ranks[first], ranks[second], len(ids))[ranks]
    ]
    return pa.table({"doc_id": ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
