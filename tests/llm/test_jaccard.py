import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nestmill.llm import jaccard, queries
from nestmill.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_classes
from nestmill.llm.minhash import SimilarityConfig
from tests.llm.corpora import make_documents_df, prose, read_sample_table
from tests.support import to_multiset, fail_first_task_attempt, get_physical_plan


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] += f"x{seed}"
    return " ".join(words)


def brute_force_similar_pairs(texts):
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, text in texts.items()
        if (words := (text or "").lower().split())
    }
    return [
        (a, b, similarity)
        for a, b in combinations(shingles, 2)
        if (
            similarity := len(shingles[a] & shingles[b])
            / len(shingles[a] | shingles[b])
        )
        >= 0.8
    ]


def brute_force_clusters(texts):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = Counter()
    for left, right, _ in brute_force_similar_pairs(texts):
        degrees.update([left, right])
        clusters.update(
            dict.fromkeys(merged := clusters[left] | clusters[right], merged)
        )
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def test_posterior_prunes_dissimilar_pairs_before_verification(monkeypatch):
    verified = []

    def fake_verify(self, texts, left, right):
        verified.extend(right)
        return np.zeros(len(right))

    monkeypatch.setattr(SimilarityConfig, "_verify", fake_verify)
    base = prose(0, 400)
    config = SimilarityConfig(band_size=4)
    texts = pa.array(
        [base]
        + [
            apply_random_edits(base, seed, 6 if seed < 20 else 55)
            for seed in range(100)
        ]
    )
    signatures = config.sketch(texts).field("signature")
    bands = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(
        101, -1, 4
    )
    assert (bands[21:] == bands[0]).all(2).any(1).sum() > 10
    config.links(texts, signatures, np.array([0]), np.arange(101))
    assert verified == list(range(1, 21))


def test_finds_all_pairs_exactly_at_threshold():
    config = SimilarityConfig()
    word_lists = [[f"w{i}_{j}" for j in range(54)] for i in range(300)]
    texts = pa.array(
        [" ".join(words[:size]) for size in (54, 44) for words in word_lists]
    )
    signatures = config.sketch(texts).field("signature")
    left, right, similarities = config.links(
        texts, signatures, np.arange(600), np.arange(600)
    )
    assert (right - left).tolist() == [300] * 300
    assert set(similarities) == {0.8}


def test_handles_large_clusters_chains_and_edge_cases_across_tiles(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 12)
    base = prose(1, 120)
    chain_words = prose(2, 400).split()
    long_text = prose(3, 30_000)
    texts = [
        *[apply_random_edits(base, seed, seed % 4) for seed in range(120)],
        *[" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)],
        *[None, None, "", " ", "one", "One\n", "one two", "a a a a a", "a a a a a a"],
        *[long_text, apply_random_edits(long_text, 0, 50), prose(4, 100)],
    ]
    docs = make_documents_df(spark, texts, class_id="mine", block=1, version=2)
    assert to_multiset(similarity_classes(docs)) == to_multiset(
        brute_force_clusters(dict(enumerate(texts)))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_central_texts_are_pairwise_similar(threshold):
    config = SimilarityConfig(threshold)
    base = prose(9, 204)
    texts = [
        apply_random_edits(base, seed, seed % 8) + f" end{seed}" * (seed % 3)
        for seed in range(80)
    ]
    texts = pa.array(
        texts + [" ".join(base.split()[start:]) for start in range(1, 60, 3)]
    )
    centres = pa.array([config.centre(texts)] * len(texts))
    central_texts = texts.filter(config.is_central(texts, centres))
    assert len(central_texts) < len(texts)
    assert len(central_texts) > 20 or threshold == 1
    assert all(
        config._verify(central_texts, *np.triu_indices(len(central_texts), 1))
        >= threshold
    )


def test_tile_count_is_linear_for_dense_near_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 2)
    tiles, make_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard, "_tiles", lambda *args: tiles.append(make_tiles(*args)) or tiles[0]
    )
    base = prose(10, 300)
    texts = [
        *(apply_random_edits(base, seed, 1) for seed in range(200)),
        base,
        base,
        apply_random_edits(base, 0, 6),
    ]
    clusters = similarity_classes(
        fail_first_task_attempt(make_documents_df(spark, texts))
    )
    assert to_multiset(clusters) == to_multiset(
        brute_force_clusters(dict(enumerate(texts)))
    )
    assert tiles[0].count() <= 2 * 101 + 1


def test_similar_pairs_returns_exact_similarity_for_distinct_texts(spark):
    texts = [apply_random_edits(prose(5, 100), seed, seed % 2 + 1) for seed in range(8)]
    pairs, members = similar_pairs(make_documents_df(spark, [*texts, texts[0], None]))
    assert to_multiset(pairs) == to_multiset(
        brute_force_similar_pairs(dict(enumerate(texts)))
    )
    assert to_multiset(members) == to_multiset([*zip(range(8), range(8)), (8, 0)])


def test_deduplication_keeps_one_row_per_cluster_with_one_shuffle_per_side(spark):
    base, other = prose(6, 100), prose(7, 100)
    texts = [
        apply_random_edits(base, 0, 1),
        base,
        base,
        other,
        other,
        None,
        prose(8, 100),
    ]
    docs = make_documents_df(
        spark, texts, [3, 2, 9, 4, 4, 5, None], key="mine", number=1
    )
    expected = [(2, base), (4, other), (5, None)]
    result = drop_near_duplicates(docs)
    assert get_physical_plan(result).count("Exchange hashpartitioning") == 2
    assert to_multiset(result) == to_multiset((*row, "mine", 1) for row in expected)


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(make_documents_df(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(small_dir, "documents")
    }
    assert to_multiset(queries.near_duplicate_classes(spark, small_dir)) == to_multiset(
        brute_force_clusters(texts)
    )
