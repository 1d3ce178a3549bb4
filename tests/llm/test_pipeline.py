from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from nestmill.llm.queries import BYTE_VOCABULARY
from nestmill.llm.steps import materialize
from nestmill.llm.vocabularies import vocabulary_path
from nestmill.queries.inputs import load
from tests.llm.corpora import make_documents_df, prose

# Synthetic documents seeded into the sample corpus.
PASSAGE = prose(1, 51)
SEEDED_DOCS = {
    "clean": prose(2, 200),
    "original": prose(3, 200),
    "exact copy": prose(3, 200),
    "near copy": prose(3, 200) + " and one more line",
    "quoting": f"{prose(4, 150)}.{PASSAGE}!{prose(5, 50)}",
    "quoting too": f"{prose(6, 150)},{PASSAGE}?",
    "junk": prose(7, 200).replace(" ", "### "),
    "short": prose(8, 10),
    "null": None,
    "foreign": prose(9, 200, "ру да ни ко ве ла ми со ту бе жи"),
}
COLLIDING_COLUMN_NAMES = [
    "kept",
    "statistics",
    "score",
    "prediction",
    "key",
    "class_id",
    "spans",
    "others",
]
SEEDED_DOC_IDS = {name: 10**12 + index for index, name in enumerate(SEEDED_DOCS)}


@pytest.fixture(scope="module")
def outputs(spark, small_dir):
    """Return the collected input rows, followed by the output rows of each stage."""
    docs = load(spark, small_dir, "documents")
    seeded_rows = [
        (SEEDED_DOC_IDS[name], text, None, "planted", len(text or ""))
        for name, text in SEEDED_DOCS.items()
    ]
    docs = docs.union(spark.createDataFrame(seeded_rows + seeded_rows[:1], docs.schema))
    stage_dfs = [
        docs := docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    assert [df.dtypes for df in stage_dfs[1:-1]] == [docs.dtypes] * 4
    return [df.collect() for df in stage_dfs]


def find_seeded_docs(rows):
    return {
        name: row.text
        for name in SEEDED_DOC_IDS
        for row in rows
        if row.doc_id == SEEDED_DOC_IDS[name]
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (0, {"junk", "short", "null"}),
        (1, {"foreign"}),
        (2, {"exact copy", "near copy"}),
    ],
)
def test_filter_stage_drops_expected_docs_without_modifying_rows(
    outputs, stage, dropped
):
    before, after = outputs[stage : stage + 2]
    assert find_seeded_docs(before).keys() - find_seeded_docs(after).keys() == dropped
    assert set(after) <= set(before)
    assert len(after) > 0.7 * len(before)


def test_removes_shared_passage_and_preserves_clean_texts(outputs):
    names = ["clean", "original", "quoting", "quoting too"]
    assert find_seeded_docs(outputs[4]) == {
        name: SEEDED_DOCS[name].replace(PASSAGE, "") for name in names
    }
    assert all(row.n_chars == len(row.text) for row in outputs[4])


def test_removes_repeated_51_word_passage_regardless_of_word_length(spark, small_dir):
    letters = " ".join(chr(ord("a") + i % 26) for i in range(51))
    short_words = prose(10, 55, "a o ü")
    fifty_words = prose(11, 50, "i n")
    templates = ["One {} two", "Three.{}!four", "five ({})"]
    texts = [
        template.format(passage)
        for passage in (letters, short_words, fifty_words)
        for template in templates
    ]
    texts.append(prose(12, 80, "e t"))
    docs = make_documents_df(spark, [*texts, letters, "", None])
    deduplicated_df = corpus_pipeline.remove_repeated_passages(spark, docs, small_dir)
    expected = [template.format("") for template in templates] * 2 + texts[6:]
    assert [row.text for row in sorted(deduplicated_df.collect())] == expected


def test_packed_pieces_decode_to_each_remaining_text_once(outputs):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    tokens_by_doc = defaultdict(list)
    for piece in sorted(outputs[5]):
        tokens_by_doc[piece.doc_id] += piece.ids
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {row.doc_id: row.text for row in outputs[4]}


def test_job_runs_on_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        empty_table = pa.Table.from_pylist([], pq.read_schema(f"{small_dir}/{name}"))
        pq.write_table(empty_table, tmp_path / name)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    assert spark.read.parquet(str(tmp_path / "packed")).count() == 0


def test_language_filter_keeps_unlabeled_corpus(spark, small_dir):
    docs = make_documents_df(spark, [prose(1, 60)], lang=None)
    assert corpus_pipeline.filter_language(spark, docs, small_dir).count() == 1
