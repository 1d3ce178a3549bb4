"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Edge-case fragments for tokenization, normalization and decoding.
FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "　",
    ],
    *[
        "a",
        "the",
        "The",
        "it's",
        "'LL",
        "123",
        ";",
        "...",
        "#$",
        "▁",
        "é",
        "é",
        "İ",
        "ΑΣ",
    ],
    *[",", ".", '"', "?!", ")", "@", "[", "`", "{"],
    *[
        "日本",
        "\U0001fae8",
        "�",
        "<s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]
TRICKY_TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join),
    min_size=40,
    max_size=80,
)


def prose(
    seed: int, n_words: int, syllables: str = "th er on an re he in ed nd ha at en"
) -> str:
    """Generate words from random syllables. The output is deterministic for given arguments."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, duplicate, special-character and very long texts."""
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(60)
    ]
    return [
        None,
        "",
        " ",
        "\n\n",
        "same",
        "same",
        "x" * 5_000,
        prose(0, 60_000),
        *random_texts,
    ]


def make_documents_df(spark, texts, ids=None, **extra_columns) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id``, ``text`` and any extra literal columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )
    return df.repartition(2).withColumns({k: lit(v) for k, v in extra_columns.items()})


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample Parquet table as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
