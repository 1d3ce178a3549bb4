"""Count tokens per document without generating token ids.

A tokenizer encodes each pre-token independently, so a document's token count is the sum of
frequency times subword count over its distinct pre-tokens. Subword counts are computed once per
distinct pre-token in the corpus and joined to the per-document frequencies.

The join has two parts. A size-limited lookup table of the most frequent pre-tokens is broadcast
and joined map-side. The remaining pre-tokens go through a shuffle join, which salts hot keys that
were too long to broadcast.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from nestmill.llm.batches import (
    count_pairs,
    map_slices,
    sizes_to_offsets,
    sum_by_row,
    make_text_udf,
    as_valid_utf8,
)
from nestmill.llm.sentence_pieces import PieceModel
from nestmill.llm.steps import most_frequent, materialize
from nestmill.llm.vocabularies import JsonVocabulary
from nestmill.llm.words import CACHE_SLICE_BYTES, Words
from nestmill.operators.skew import join_skewed

# Longer pre-tokens are never broadcast, which bounds the lookup table in bytes as well as rows.
MAX_BROADCAST_BYTES = 64

_PARTIAL_COUNTS_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_tokens bigint,
    rare array<struct<pre_token: string, frequency: bigint>>
"""


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    max_broadcast: int = 400_000,
    sample_fraction: float = 0.1,
) -> DataFrame:
    """Return ``n_bytes`` (UTF-8) and ``n_tokens`` per ``doc_id``, without adding special tokens.

    A ``.model`` vocabulary is read as a ``sentencepiece`` file, any other as a ``tokenizers`` file.
    Null or empty text counts as 0. Rows with the same id, including null, are summed as one
    document. Up to ``max_broadcast`` pre-tokens are selected for the broadcast join from a sample
    of the rows; sampling affects shuffle volume but never the counts.
    """
    spark = docs.sparkSession
    vocabulary_cls = (
        PieceModel if vocabulary_path.endswith(".model") else JsonVocabulary
    )
    get_vocabulary = vocabulary_cls.on_workers(spark, vocabulary_path)
    texts = docs.select(col("doc_id").cast("bigint"), as_valid_utf8())
    count_pieces = make_text_udf(
        lambda pre_tokens: get_vocabulary().count_pieces(pre_tokens), "int"
    )

    def with_piece_counts(df: DataFrame) -> DataFrame:
        return df.select("pre_token", count_pieces("pre_token").alias("pieces"))

    def compute_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _document_frequencies(get_vocabulary().pre_tokenize(batch["text"]))

    sample = texts.sample(fraction=sample_fraction, seed=0)
    doc_freqs = map_slices(
        sample, compute_doc_frequencies, "pre_token string, count bigint"
    )
    doc_freqs = materialize(
        doc_freqs.groupBy("pre_token").agg(F.sum("count").alias("count"))
    )
    lookup = with_piece_counts(most_frequent(doc_freqs, max_broadcast)).toArrow()
    lookup = spark.sparkContext.broadcast(lookup.combine_chunks())

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_partial_counts(
            batch, get_vocabulary().pre_tokenize(batch["text"]), lookup.value
        )

    partial_counts = materialize(
        map_slices(texts, count_batch_tokens, _PARTIAL_COUNTS_SCHEMA, CACHE_SLICE_BYTES)
    )
    rare_df = partial_counts.select("doc_id", inline("rare"))
    piece_counts = materialize(
        with_piece_counts(rare_df.select("pre_token").distinct())
    )
    rare_counts = join_skewed(
        rare_df, piece_counts.hint("shuffle_hash"), "pre_token"
    ).selectExpr("doc_id", "0 AS n_bytes", "frequency * pieces AS n_tokens")
    return (
        partial_counts.drop("rare")
        .unionByName(rare_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    )


def _document_frequencies(pre_tokens: Words) -> pa.RecordBatch:
    """Return the document frequency of each pre-token that is short enough to broadcast."""
    _, codes, _ = count_pairs(pre_tokens.rows, pre_tokens.codes)
    counts = sum_by_row(codes, None, len(pre_tokens.distinct))
    is_short = pc.less_equal(pc.binary_length(pre_tokens.distinct), MAX_BROADCAST_BYTES)
    return pa.record_batch({"pre_token": pre_tokens.distinct, "count": counts}).filter(
        is_short
    )


def _compute_partial_counts(
    docs: pa.RecordBatch, pre_tokens: Words, lookup: pa.Table
) -> pa.RecordBatch:
    """Return each text's token count for pre-tokens in ``lookup``, and frequencies for the rest."""
    rows, codes, frequencies = count_pairs(pre_tokens.rows, pre_tokens.codes)
    piece_counts = lookup["pieces"].take(
        pc.index_in(pre_tokens.distinct, lookup["pre_token"])
    )
    is_rare = piece_counts.is_null().to_numpy()[codes]
    sum_per_doc = partial(sum_by_row, n_rows=len(docs))
    rare_entries = pa.StructArray.from_arrays(
        [pre_tokens.distinct.take(codes[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
            "n_tokens": sum_per_doc(
                rows, piece_counts.fill_null(0).to_numpy()[codes] * frequencies
            ),
            "rare": pa.ListArray.from_arrays(
                sizes_to_offsets(sum_per_doc(rows, is_rare)), rare_entries
            ),
        }
    )
