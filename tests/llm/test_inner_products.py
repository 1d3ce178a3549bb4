import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from nestmill.llm import inner_products, queries, queries_sql
from nestmill.llm.inner_products import quantize, top_inner_products
from tests.support import assert_matches_sql, to_multiset, rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count, seed=0):
    """Generate vectors around a few directions, with widely varying norms and many exact ties."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(6, 12))[rng.integers(0, 6, count)]
    vectors = (directions + 0.2 * rng.normal(size=(count, 12))) * rng.lognormal(
        2, 0.4, (count, 1)
    )
    vectors[::3] = vectors[0]
    vectors[1::50] = 0
    return dict(enumerate(vectors.round().astype(int).tolist()))


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors.items():
        scores = {i: sum(a * b for a, b in zip(query, v)) for i, v in vectors.items()}
        del scores[query_id]
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def to_tile_table(vectors):
    norms = np.linalg.norm(list(vectors.values()), axis=1)
    columns = {
        "vec_id": list(vectors),
        "vector": list(vectors.values()),
        "length": norms,
    }
    return pa.table({**columns, "bound": pa.nulls(len(vectors), pa.int64())})


@pytest.mark.parametrize(
    "cosine", [0.0, 0.8, 2.0], ids=["coordinates", "both", "lengths"]
)
def test_pruning_strategies_match_brute_force(monkeypatch, cosine):
    monkeypatch.setattr(inner_products, "MIN_PRUNING_COSINE", cosine)
    vectors = make_clustered_vectors(900)
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(60)}
    actual = inner_products._search_tile(
        to_tile_table(query_vectors), to_tile_table(vectors), 4, True
    )
    expected = [
        (query_id, *match)
        for query_id, _, *match in brute_force_top_k(query_vectors, vectors, 4)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


def test_matches_brute_force_across_shards_and_blocks(spark, shuffled_joins):
    vectors = make_clustered_vectors(400)
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    df = df.selectExpr("*", "1 AS length", "2 AS shard")
    actual = top_inner_products(
        df.where("vec_id < 40"), df, 5, shard_size=60, block_size=15
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k({i: vectors[i] for i in range(40)}, vectors, 5)
    )


def test_handles_edge_cases_and_products_exceeding_double_precision(spark):
    valid_vectors = {1: [2**30 + 1, -3], 2: [2**30 + 3], 3: [], 4: [-1, 5, 7]}
    edge_case_rows = [
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
        (4, [-1, 5, 7]),
        (4, [-2]),
    ]
    df = spark.createDataFrame([*valid_vectors.items(), *edge_case_rows], SCHEMA)
    actual = top_inner_products(df, df, 5, shard_size=2)
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(valid_vectors, valid_vectors, 5)
    )
    assert top_inner_products(df, df.limit(0), 5).collect() == []
    assert top_inner_products(df.limit(0), df, 5).collect() == []


def test_raises_on_int64_overflow(spark):
    df = spark.createDataFrame([(1, [2**40]), (2, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="do not fit 64 bits"):
        top_inner_products(df, df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert rows(df.select(quantize(df["v"], 256))) == [
        ([128, -1],),
        ([],),
        *[(None,)] * 4,
    ]


def test_best_matches_agrees_with_sql_on_sample_embeddings(spark, sample_dir):
    actual = queries.best_matches(spark, sample_dir)
    assert_matches_sql(actual, sample_dir, queries_sql.BEST_MATCHES)
