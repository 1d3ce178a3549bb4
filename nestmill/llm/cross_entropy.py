"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same vocabulary, order and smoothing (interpolated absolute discounting)
are trained: one on the target texts and one on the whole corpus. A document's score is its
per-token loss under the first minus that under the second, so lower means closer to the target.

A model would favour documents it was trained on. Texts are therefore split into two folds by hash,
which keeps duplicates together, and each text is scored by the other fold's models.

The vocabulary and the n-gram tables are DataFrames and need not fit on one machine. The most
frequent words and n-grams are broadcast, which also keeps these hot keys out of the shuffle joins
that look up the rest. The broadcast threshold affects performance only, never the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from nestmill.llm.batches import (
    to_bytes_and_offsets,
    count_pairs,
    from_bytes_and_offsets,
    map_slices,
    mix64,
    sizes_to_offsets,
    as_valid_utf8,
)
from nestmill.llm.steps import most_frequent, materialize
from nestmill.llm.words import split_words
from nestmill.operators.numbering import number_rows
from nestmill.operators.skew import join_skewed

# Cap the broadcasts in rows and in bytes. Rarer or longer words are looked up with a join instead.
MAX_BROADCAST_WORDS = 200_000
MAX_BROADCAST_BYTES = 64

_EDGE, _UNKNOWN, _FIRST_WORD = range(3)

_MODELS = ["target_0", "target_1", "background_0", "background_1"]

_SLICE_BYTES = 8 << 20

# Approximate number of tokens per shard when counting n-grams.
_SHARD_TOKENS = 1 << 20

# A large corpus is joined to its losses in several passes to limit peak scratch disk usage.
_PASS_TOKENS = 10_000_000
_MAX_PASSES = 3

_LOSS_COLUMNS = ["target_loss", "background_loss"]

_LOSS_TOTALS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    *,
    order: int = 2,
    vocabulary_size: int | None = None,
    discount: float = 0.7,
    max_broadcast: int = 1_000_000,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per ``doc_id``.

    Losses are in bits per token. Text is lower-cased, split on ASCII whitespace and terminated with
    an end token, so a null or empty text has one token. The vocabulary is every word that occurs at
    least twice in the ``text`` of ``target``; all others map to one unknown token.
    ``vocabulary_size`` limits it to the most frequent words, breaking ties alphabetically. A model
    with no training text is uniform. Rows that share an id, even null, are scored as one document.

    An n-gram must fit in 62 bits: about two billion words at order 2, a million at order 3. A
    larger vocabulary raises ``ValueError``.
    """
    sc = docs.sparkSession.sparkContext
    corpus_df, target = _with_folds(docs, col("doc_id").cast("bigint")), materialize(
        _with_folds(target)
    )
    vocab_df = _build_vocabulary(target, vocabulary_size)
    first_rare_id = _FIRST_WORD + min(max_broadcast, MAX_BROADCAST_WORDS)
    is_rare = (col("token") >= first_rare_id) | (
        octet_length("word") > MAX_BROADCAST_BYTES
    )
    common_vocab = sc.broadcast(vocab_df.where(~is_rare).toArrow().combine_chunks())
    encoder = _NgramEncoder(
        common_vocab, order, vocab_df.count() + _FIRST_WORD, first_rare_id
    )
    if order < 1 or max(order, 2) * encoder.bits > 62:
        raise ValueError(
            f"the order must be from 1 to {62 // encoder.bits} for this vocabulary"
        )

    corpus_df, target = (
        _encode_texts(df, vocab_df.where(is_rare), encoder)
        for df in (corpus_df, target)
    )
    token_counts_df = corpus_df.select("n_tokens").union(target.select("n_tokens"))
    total_tokens = token_counts_df.agg(F.sum("n_tokens")).first()[0] or 0
    counts_df = materialize(_count_ngrams(encoder, target, corpus_df, total_tokens))
    with_probabilities = _build_estimator(counts_df, order, encoder, discount)

    corpus_counts_df = counts_df.withColumn(
        "count", col("background_0") + col("background_1")
    )
    frequent_ngrams = most_frequent(corpus_counts_df, max_broadcast // 2).drop("count")
    frequent_ngrams = _compute_losses(with_probabilities(frequent_ngrams)).toArrow()
    frequent_ngrams = sc.broadcast(frequent_ngrams.sort_by("key").combine_chunks())

    n_passes = min(total_tokens // _PASS_TOKENS + 1, _MAX_PASSES)
    schema = ", ".join(
        [
            _LOSS_TOTALS_SCHEMA,
            *(f"rare_{pass_idx} array<bigint>" for pass_idx in range(n_passes)),
        ]
    )

    def sum_frequent_losses(batch: pa.RecordBatch) -> pa.RecordBatch:
        return encoder.tally(batch, frequent_ngrams.value, n_passes)

    frequent_sums_df = materialize(
        map_slices(corpus_df, sum_frequent_losses, schema, sized_by="tokens")
    )
    partial_sums_df = frequent_sums_df.select("doc_id", "n_tokens", *_LOSS_COLUMNS)
    for pass_idx in range(n_passes):
        losses_df = _compute_losses(
            with_probabilities(counts_df.where(col("gram") % n_passes == pass_idx))
        )
        rare_sums_df = (
            frequent_sums_df.select("doc_id", explode(f"rare_{pass_idx}").alias("key"))
            .join(losses_df.hint("shuffle_hash"), "key")
            .groupBy("doc_id")
            .agg(*[F.sum(loss).alias(loss) for loss in _LOSS_COLUMNS])
        )
        partial_sums_df = partial_sums_df.unionByName(
            materialize(rare_sums_df).withColumn("n_tokens", lit(0))
        )

    n_tokens = F.sum("n_tokens")
    mean_losses = [(F.sum(loss) / n_tokens).alias(loss) for loss in _LOSS_COLUMNS]
    return (
        partial_sums_df.groupBy("doc_id")
        .agg(n_tokens.alias("n_tokens"), *mean_losses)
        .withColumn("score", col("target_loss") - col("background_loss"))
    )


@dataclass(frozen=True)
class _NgramEncoder:
    """Encodes texts as bit-packed n-grams: ``bits`` per token, with the last token in the low bits.

    ``common`` holds the token ids of the broadcast words, all below ``first_rare``. If the
    vocabulary has other words, each row carries the ones it needs in its ``rare_words`` column.
    """

    common: Broadcast
    order: int
    n_tokens: int
    first_rare: int

    @property
    def bits(self) -> int:
        return (self.n_tokens - 1).bit_length()

    def uncommon(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's ``digest`` and its distinct ``words`` that are not broadcast."""
        words = split_words(pc.utf8_lower(batch["text"]))
        is_common = pc.is_in(words.distinct, self.common.value["word"])
        needs_lookup = ~is_common.to_numpy(zero_copy_only=False)[words.codes]
        rows, codes, _ = count_pairs(
            words.rows[needs_lookup], words.codes[needs_lookup]
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        word_lists = pa.ListArray.from_arrays(offsets, words.distinct.take(codes))
        return pa.record_batch({"digest": batch["digest"], "words": word_lists})

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace ``text`` with ``n_tokens`` and ``tokens`` (packed int32 ids, end token last)."""
        words = split_words(pc.utf8_lower(batch["text"]))
        vocab = self.common.value
        if "rare_words" in batch.schema.names:
            rare_vocab = pa.Table.from_struct_array(batch["rare_words"].flatten())
            vocab = pa.concat_tables([vocab, rare_vocab.cast(vocab.schema)])
            batch = batch.drop_columns("rare_words")
        token_ids = (
            vocab["token"]
            .take(pc.index_in(words.distinct, vocab["word"]))
            .fill_null(_UNKNOWN)
        )
        n_words = words.per_row()
        tokens = np.insert(
            token_ids.to_numpy().astype(np.int32)[words.codes], n_words.cumsum(), _EDGE
        )
        output_batch = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(n_words + 1)
        )
        return output_batch.append_column(
            "tokens", _pack_as_binary(tokens, n_words + 1)
        )

    def count(self, batch: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
        """Return the per-fold n-gram ``keys`` and their ``counts``, grouped by ``shard``."""
        keys, counts = np.unique(self._keys(batch)[1], return_counts=True)
        shard_ids = mix64((keys >> 1).view(np.uint64)) % np.uint64(n_shards)
        shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
        sort_indices = np.argsort(shard_ids, kind="stable")
        nonempty_shards, sizes = np.unique(shard_ids, return_counts=True)
        return pa.record_batch(
            {
                "shard": nonempty_shards.astype(np.int64),
                "keys": _pack_as_binary(keys[sort_indices], sizes),
                "counts": _pack_as_binary(counts[sort_indices].astype(np.int32), sizes),
            }
        )

    def tally(
        self, batch: pa.RecordBatch, frequent_ngrams: pa.Table, n_passes: int
    ) -> pa.RecordBatch:
        """Sum the losses of each text's frequent n-grams and group its remaining keys by pass."""
        rows, keys = self._keys(batch)
        frequent_keys = frequent_ngrams["key"].to_numpy()
        distinct_keys, codes = np.unique(keys, return_inverse=True)
        indices = np.searchsorted(frequent_keys, distinct_keys)[codes]
        is_frequent = indices < len(frequent_keys)
        is_frequent[is_frequent] = (
            frequent_keys[indices[is_frequent]] == keys[is_frequent]
        )
        columns = {name: batch[name] for name in ("doc_id", "n_tokens")}
        for name in _LOSS_COLUMNS:
            sums = np.bincount(
                rows[is_frequent],
                frequent_ngrams[name].take(indices[is_frequent]),
                len(batch),
            )
            columns[name] = sums.astype(np.float64)
        rows = rows[~is_frequent]
        keys = keys[~is_frequent]
        pass_indices = (keys >> 1) % n_passes
        for pass_idx in range(n_passes):
            offsets = sizes_to_offsets(
                np.bincount(rows[pass_indices == pass_idx], minlength=len(batch))
            )
            columns[f"rare_{pass_idx}"] = pa.ListArray.from_arrays(
                offsets, keys[pass_indices == pass_idx]
            )
        return pa.record_batch(columns)

    def _keys(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's row index and key: the n-gram ending there, then a fold bit."""
        tokens = (
            to_bytes_and_offsets(batch["tokens"])[0].view(np.int32).astype(np.int64)
        )
        rows = np.repeat(np.arange(len(batch)), batch["n_tokens"].to_numpy())
        ngrams = tokens.copy()
        for lag in range(1, self.order):
            lagged_tokens = np.where(rows[lag:] == rows[:-lag], tokens[:-lag], _EDGE)
            ngrams[lag:] |= lagged_tokens << (lag * self.bits)
        return rows, ngrams << 1 | batch["fold"].to_numpy()[rows]


def _pack_as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack runs of numbers into binary values, which Spark moves without per-element processing."""
    return from_bytes_and_offsets(
        values.view(np.uint8), sizes_to_offsets(sizes) * values.itemsize, pa.binary()
    )


def _with_folds(df: DataFrame, *extra_columns: Column) -> DataFrame:
    return df.select(*extra_columns, as_valid_utf8()).withColumn(
        "fold", pmod(xxhash64("text"), 2)
    )


def _build_vocabulary(target: DataFrame, max_size: int | None) -> DataFrame:
    """Assign each ``word`` a consecutive ``token`` id, in descending order of frequency."""

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(pc.utf8_lower(batch["text"]))
        return pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )

    word_counts_df = materialize(
        map_slices(target, count_words, "word string, count bigint", _SLICE_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > 1)
    )
    ranked_df = number_rows(word_counts_df, [desc("count"), "word"], "rank")
    vocab_df = (
        ranked_df if max_size is None else ranked_df.where(col("rank") <= max_size)
    )
    return materialize(
        vocab_df.select("word", (col("rank") - 1 + _FIRST_WORD).alias("token"))
    )


def _encode_texts(
    texts_df: DataFrame, rare_vocab_df: DataFrame, encoder: _NgramEncoder
) -> DataFrame:
    """Encode texts as ``n_tokens`` and ``tokens``; ``rare_vocab_df`` has the non-broadcast words."""
    schema = f"{texts_df.drop('text').schema.toDDL()}, n_tokens bigint, tokens binary"
    if not rare_vocab_df.isEmpty():
        texts_df = _with_rare_words(texts_df, rare_vocab_df, encoder)
    return materialize(map_slices(texts_df, encoder.encode, schema, _SLICE_BYTES))


def _with_rare_words(
    texts_df: DataFrame, rare_vocab_df: DataFrame, encoder: _NgramEncoder
) -> DataFrame:
    """Add ``rare_words``: the ``rare_vocab_df`` entries that occur in the text, or null if none do.

    Texts with colliding hashes also get each other's words, which is harmless.
    """
    texts_df = texts_df.withColumn("digest", xxhash64("text"))
    candidates_df = map_slices(
        texts_df, encoder.uncommon, "digest bigint, words array<string>", _SLICE_BYTES
    )
    candidates_df = materialize(candidates_df).select(
        "digest", explode("words").alias("word")
    )
    matched_df = (
        join_skewed(candidates_df, rare_vocab_df.hint("shuffle_hash"), "word")
        .groupBy("digest")
        .agg(collect_set(struct("word", "token")).alias("rare_words"))
    )
    matched_df = materialize(matched_df).hint("shuffle_hash")
    return join_skewed(texts_df, matched_df, "digest", keep_unmatched=True).drop(
        "digest"
    )


def _count_ngrams(
    encoder: _NgramEncoder, target: DataFrame, background: DataFrame, total_tokens: int
) -> DataFrame:
    """Count each highest-order n-gram (``gram``) for each of the four models."""
    n_partitions = int(target.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_batch = partial(
        encoder.count, n_shards=max(total_tokens // _SHARD_TOKENS, 4 * n_partitions)
    )

    def count_by_shard(texts_df: DataFrame, first_model: int) -> DataFrame:
        schema = "shard bigint, keys binary, counts binary"
        shards = map_slices(
            texts_df, count_batch, schema, _SLICE_BYTES, sized_by="tokens"
        )
        return shards.withColumn("first_model", lit(first_model))

    shards = (
        count_by_shard(target, 0).union(count_by_shard(background, 2)).groupBy("shard")
    )
    return shards.applyInArrow(
        _add_up, ", ".join(f"{name} bigint" for name in ["gram", *_MODELS])
    )


def _add_up(shard: pa.Table) -> pa.Table:
    keys, offsets = to_bytes_and_offsets(shard["keys"].combine_chunks())
    keys = keys.view(np.int64)
    sizes = np.diff(offsets) // 8
    counts = to_bytes_and_offsets(shard["counts"].combine_chunks())[0].view(np.int32)
    ngrams, codes = np.unique(keys >> 1, return_inverse=True)
    model_indices = np.repeat(shard["first_model"].to_numpy(), sizes) + (keys & 1)
    sums = np.bincount(
        model_indices * len(ngrams) + codes, counts, len(_MODELS) * len(ngrams)
    )
    return pa.table(
        [ngrams, *sums.astype(np.int64).reshape(len(_MODELS), -1)], ["gram", *_MODELS]
    )


def _build_estimator(
    counts_df: DataFrame, order: int, encoder: _NgramEncoder, discount: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a ``p_MODEL`` column per model to any subset of ``counts_df``.

    Each is the probability of an n-gram's last token given its context, estimated from all rows.
    """

    def join_lower_order(
        df: DataFrame, lower_order_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Join a table of lower-order n-grams: the empty n-gram, unigrams, or longer ones."""
        if order > 2:
            return join_skewed(df, lower_order_df, join_key)
        if order == 1 or encoder.n_tokens <= encoder.first_rare:
            return df.join(broadcast(lower_order_df), join_key)
        is_rare = col(join_key) >= encoder.first_rare
        common_joined_df = df.where(~is_rare).join(
            broadcast(lower_order_df.where(~is_rare)), join_key
        )
        rare_lookup_df = lower_order_df.where(is_rare).hint("shuffle_hash")
        return common_joined_df.unionByName(
            join_skewed(df.where(is_rare), rare_lookup_df, join_key)
        )

    context = shiftright("gram", encoder.bits)
    suffix = pmod("gram", 1 << (encoder.bits * (order - 1)))
    context_stats_df = materialize(
        counts_df.groupBy(context.alias("context")).agg(
            *[F.sum(model).alias(f"total_{model}") for model in _MODELS],
            *[count_if(col(model) > 0).alias(f"kinds_{model}") for model in _MODELS],
        )
    )
    if order > 1:
        suffixes = counts_df.groupBy(suffix.alias("gram"))
        suffixes = materialize(
            suffixes.agg(*[F.sum(model).alias(model) for model in _MODELS])
        )
        suffix_probs_df = _build_estimator(suffixes, order - 1, encoder, discount)(
            suffixes
        ).selectExpr(
            "gram AS ending", *[f"p_{model} AS lower_{model}" for model in _MODELS]
        )
        suffix_probs_df = materialize(suffix_probs_df)

    def estimate_probability(model: str) -> Column:
        lower_order_prob = col(f"lower_{model}")
        backoff_mass = discount * col(f"kinds_{model}") * lower_order_prob
        smoothed_count = greatest(col(model) - discount, lit(0)) + backoff_mass
        return coalesce(
            try_divide(smoothed_count, f"total_{model}"), lower_order_prob
        ).alias(f"p_{model}")

    def with_probabilities(df: DataFrame) -> DataFrame:
        if order == 1:
            df = df.withColumns(
                {f"lower_{model}": lit(1 / encoder.n_tokens) for model in _MODELS}
            )
        else:
            df = join_lower_order(
                df.withColumn("ending", suffix), suffix_probs_df, "ending"
            )
        df = join_lower_order(
            df.withColumn("context", context), context_stats_df, "context"
        )
        return df.select("gram", *_MODELS, *map(estimate_probability, _MODELS))

    return with_probabilities


def _compute_losses(probabilities_df: DataFrame) -> DataFrame:
    """Compute both losses for each ``key`` in the corpus, using the other fold's models."""
    fold_structs = [
        struct(
            (2 * col("gram") + fold).alias("key"),
            col(f"background_{fold}").alias("count"),
            (-log2(f"p_target_{1 - fold}")).cast("float").alias("target_loss"),
            (-log2(f"p_background_{1 - fold}")).cast("float").alias("background_loss"),
        )
        for fold in (0, 1)
    ]
    return (
        probabilities_df.select(inline(array(*fold_structs)))
        .where(col("count") > 0)
        .drop("count")
    )
