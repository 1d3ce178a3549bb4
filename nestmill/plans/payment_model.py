"""Impute total payments that become null during cleaning.

The model combines three log-scale estimates: the diagnosis group's median payment, and the row's
covered charges and Medicare payment, each scaled by the group's median ratio of total payment to
that amount. Estimates are weighted by their inverse squared interquartile range (IQR) in training.
Medians and quartiles are used because amounts that had a leading digit stripped instead of a
currency symbol are outliers that would skew a mean.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    grouping,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from nestmill.operators import join_skewed
from nestmill.storage import stage

_PERCENTILE_ACCURACY = 1000
# Select both middle values for even row counts; percentile_approx at 0.5 returns only the lower.
_MEDIAN_PERCENTILES = [0.5, 0.5 + 1e-9]
# Shrinkage prior: the group size at which the group and overall medians have equal weight.
_PRIOR_ROWS = 2
# Lower bound on the IQR, so that an estimate with zero spread has a finite weight.
_MIN_SPREAD = 1e-3
# Clipping bound on the log scale, so that predictions are finite and positive for any input.
_LOG_LIMIT = 700.0


@dataclass(frozen=True)
class PaymentModel:
    """Statistics for the log ratio of total payment to each feature, overall and per ``drg``."""

    overall: Mapping[str, Row]
    by_group: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> PaymentModel:
        """Fit the model in a single pass over the rows with a positive ``total_pay``."""
        log_ratios_df = df.where(col("total_pay") > 0).select(
            "drg",
            *[
                (log("total_pay") - feature).alias(name)
                for name, feature in _build_log_features().items()
            ],
        )
        feature_names = log_ratios_df.columns[1:]
        is_overall = (grouping("drg") == 1).alias("is_overall")
        stats_df = stage(
            log_ratios_df.rollup("drg").agg(
                is_overall, *map(_summarize_distribution, feature_names)
            )
        )
        overall_row = stats_df.where("is_overall").first()
        overall_stats = {
            name: overall_row[name]
            for name in feature_names
            if overall_row and overall_row[name].rows
        }
        return cls(overall_stats, stats_df.where("NOT is_overall"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_total_pay``, and the group's median payment as ``baseline_total_pay``."""
        features = _build_log_features()
        weighted_sum = lit(0.0)
        total_weight = lit(0.0)
        for name, overall_stats in self.overall.items():
            feature, group_stats = features[name], col(name)
            weight = max(overall_stats.spread, _MIN_SPREAD) ** -2
            group_weight = group_stats["rows"] / (group_stats["rows"] + _PRIOR_ROWS)
            group_offset = coalesce(
                group_weight * (group_stats["median"] - overall_stats.median), lit(0.0)
            )
            weighted_sum += coalesce(
                (feature + overall_stats.median + group_offset) * weight, lit(0.0)
            )
            total_weight += when(feature.isNotNull(), weight).otherwise(0.0)
        log_estimate = coalesce(try_divide(weighted_sum, total_weight), lit(0.0))
        clipped_estimate = least(
            greatest(log_estimate, lit(-_LOG_LIMIT)), lit(_LOG_LIMIT)
        )
        default_baseline = self.overall["level"].plain_median if self.overall else 1.0
        return join_skewed(df, self.by_group, "drg", keep_unmatched=True).select(
            *df.columns,
            exp(clipped_estimate).alias("predicted_total_pay"),
            coalesce("level.plain_median", lit(default_baseline)).alias(
                "baseline_total_pay"
            ),
        )


def predict_held_out(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Fit a model excluding the ``held_out`` providers, then predict every row.

    A provider is held out when its ID is divisible by ``num_folds``.
    """
    flagged_df = df.withColumn("held_out", col("provider_id") % num_folds == 0)
    return PaymentModel.fit(flagged_df.where(~col("held_out"))).predict(flagged_df)


def compute_held_out_errors(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the held-out median absolute relative error of the model and baseline."""

    def median_error(column: str) -> Column:
        error = F.abs(col(column) / col("total_pay") - 1)
        middle_values = percentile_approx(
            error, _MEDIAN_PERCENTILES, _PERCENTILE_ACCURACY
        )
        return (middle_values[0] + middle_values[1]) / 2

    return predictions_df.where(col("held_out") & (col("total_pay") > 0)).agg(
        count("*").alias("held_out_rows"),
        median_error("predicted_total_pay").alias("model_error"),
        median_error("baseline_total_pay").alias("baseline_error"),
    )


def _summarize_distribution(log_ratio: str) -> Column:
    """Aggregate a log ratio into ``rows``, ``median``, ``spread`` (IQR) and linear-scale ``plain_median``."""
    quantiles = percentile_approx(
        log_ratio, [0.25, *_MEDIAN_PERCENTILES, 0.75], _PERCENTILE_ACCURACY
    )
    q1, median_low, median_high, q3 = (quantiles[i] for i in range(4))
    return struct(
        count(log_ratio).alias("rows"),
        ((median_low + median_high) / 2).alias("median"),
        (q3 - q1).alias("spread"),
        (exp(median_low) / 2 + exp(median_high) / 2).alias("plain_median"),
    ).alias(log_ratio)


def _build_log_features() -> dict[str, Column]:
    """Build the log-scale feature for each estimate. Non-positive amounts yield null."""
    return {
        "level": lit(0.0),
        "to_covered": log("covered"),
        "to_medicare": log("medicare_pay"),
    }
