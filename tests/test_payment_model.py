import pytest
from pyspark.sql.functions import col, when

from nestmill.plans.payment_model import predict_held_out
from tests.support import to_multiset


@pytest.fixture(scope="module")
def amounts(spark):
    """Return payments that are exactly 1.25x Medicare's and loosely correlated with charges."""
    return spark.range(1, 200).selectExpr(
        "id AS provider_id",
        "CAST(id % 3 AS string) AS drg",
        "1e2 * id * (3 + id % 7) AS covered",
        "1.25e2 * id AS total_pay",
        "1e2 * id AS medicare_pay",
    )


def test_lowest_variance_estimate_dominates_prediction(amounts):
    for row in predict_held_out(amounts).collect():
        assert row.predicted_total_pay == pytest.approx(row.total_pay, rel=1e-3)


def test_held_out_labels_do_not_leak_into_predictions(amounts):
    perturbed_pay = when(col("provider_id") % 5 == 0, 1e12).otherwise(col("total_pay"))
    original_predictions, perturbed_predictions = (
        predict_held_out(df).drop("total_pay")
        for df in (amounts, amounts.withColumn("total_pay", perturbed_pay))
    )
    assert to_multiset(original_predictions) == to_multiset(perturbed_predictions)
