"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory. Each result
is materialized to shared storage before the next stage reads it. Extra columns pass through the
first four stages unchanged, regardless of their names, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from nestmill.llm.jaccard import drop_near_duplicates
from nestmill.llm.language import filter_by_language, train_language_model
from nestmill.llm.packing import pack_documents
from nestmill.llm.quality import filter_by_quality, learn_quality_rules
from nestmill.llm.queries import BYTE_VOCABULARY, END_ID, SEQUENCE_LENGTH
from nestmill.llm.repeats import remove_repeats
from nestmill.llm.steps import materialize
from nestmill.llm.vocabularies import vocabulary_path
from nestmill.queries.inputs import load
from nestmill.session import job_session

# A passage counts as long if it reaches either the byte or the word threshold.
MIN_PASSAGE_BYTES = 250
MIN_PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from ``labels``.

    Null and empty texts count as too short. Duplicate rows get the same result and are not
    deduplicated.
    """
    return filter_by_quality(
        docs, learn_quality_rules(docs, load(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus languages.

    A null ``lang`` only excludes a row from training. If it is null in every row, all rows are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Only one row is kept per id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicated passages and drop documents that end up blank.

    ``n_chars`` is recomputed from the remaining text.
    """
    cleaned_df = remove_repeats(
        docs, min_length=MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    cleaned_df = cleaned_df.where(col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences.

    Every row is packed; a null or empty text yields only the end-of-document token.
    """
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    return pack_documents(docs, vocabulary, end_id=END_ID, capacity=SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    with job_session("corpus_pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
