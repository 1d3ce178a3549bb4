import random

import pytest

from nestmill.operators import connected_groups, groups
from tests.brute_force import find_connected_components
from tests.support import temporary_spark_conf, rows

# Force many small partitions so each task sees only a fraction of any group and hot keys are split.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_components(spark, pairs, member_type="int"):
    df = spark.createDataFrame(pairs, f"who {member_type}, what string")
    return {
        member: (min_member, size)
        for member, min_member, size in rows(connected_groups(df, "who", "what"))
    }


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS_SETTINGS], ids=["few tasks", "many tasks"]
)
def test_chains_hot_keys_and_random_graphs_match_brute_force(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(groups, "HOLDERS_PER_LANE", 100)
    rng = random.Random(1)
    chain_pairs = [
        (member + step, f"link {member}") for member in range(300) for step in (0, 1)
    ]
    hot_key_pairs = [(member, "hot") for member in range(1000, 2000)]
    random_pairs = [
        (rng.randrange(1990, 2400), f"t{rng.randrange(400)}") for _ in range(450)
    ]
    pairs = chain_pairs + hot_key_pairs + random_pairs
    with temporary_spark_conf(spark, settings):
        assert collect_components(spark, pairs) == find_connected_components(pairs)


def test_nulls_and_duplicate_pairs_do_not_connect_members(spark):
    pairs = [("a", None), ("b", None), ("c", "x"), ("c", "x"), (None, "y"), ("d", "y")]
    assert collect_components(spark, pairs, "string") == {}


def test_min_member_uses_code_point_order(spark):
    assert collect_components(spark, [("😀", "x"), ("～", "x")], "string") == {
        "😀": ("～", 2),
        "～": ("～", 2),
    }
