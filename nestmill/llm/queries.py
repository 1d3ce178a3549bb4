"""Predefined queries over a directory of ``documents``, ``labels``, ``embeddings`` and ``pages``.

For operators that produce text or token ids, the queries report output sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from nestmill.llm.cross_entropy import cross_entropy_difference
from nestmill.llm.inner_products import quantize, top_inner_products
from nestmill.llm.jaccard import similarity_classes
from nestmill.llm.language import identify_language, train_language_model
from nestmill.llm.main_text import extract_main_text
from nestmill.llm.packing import pack_documents
from nestmill.llm.quality import COUNT_COLUMNS, evaluate_quality, learn_quality_rules
from nestmill.llm.repeats import annotate_repeats
from nestmill.llm.sentence_pieces import encode_pieces
from nestmill.llm.token_counts import count_tokens
from nestmill.llm.vocabularies import vocabulary_path
from nestmill.queries.inputs import load

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

SEQUENCE_LENGTH = 2048
END_ID = 0


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token, decode it, and report the token count and digests."""
    docs = load(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs, vocabulary_path(PIECE_MODEL), add_end=True, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate passages of at least 400 bytes.

    The last two columns also count duplicate passages under 400 bytes that exceed 50 words.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return annotate_repeats(
        load(spark, data_dir, "documents"), min_length=400, passage_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("bigint").alias("n_passages"),
    )


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high quality and non-toxic; lower is more similar."""
    docs = load(spark, data_dir, "documents")
    target_labels = load(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    target_docs = docs.join(target_labels.hint("shuffle_hash"), "doc_id", "left_semi")
    return cross_entropy_difference(docs, target_docs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = load(spark, data_dir, "documents")
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    return pack_documents(
        docs, vocabulary, end_id=END_ID, capacity=SEQUENCE_LENGTH, with_ids=False
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, 5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return similarity_classes(load(spark, data_dir, "documents"))


def document_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and the learned rule rejecting it, if any."""
    docs = load(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, load(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )
