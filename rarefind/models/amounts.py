"""Features that compare an amount with statistics from the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefind.functions.amounts import (
    HOURS_PER_DAY,
    amount_log,
    hour_of_day,
    relative_to,
)
from rarefind.functions.sql_text import (
    double_array_literal,
    double_literal,
    nullable_double_sql,
)
from rarefind.operators.quantiles import summarize_columns

# Input columns that enable the derived features, followed by the derived feature names.
AMOUNT_COLUMN_NAMES = ("Amount", "amount")
TIME_COLUMN_NAMES = ("Time", "time_s")
AMOUNT_FEATURES = ("amount_log", "amount_to_median")
HOURLY_FEATURES = ("hour", "amount_hour_mean", "amount_to_hour_mean")


def find_amount_and_time_columns(
    numeric_features: Sequence[str],
) -> tuple[str | None, str | None]:
    """Return the amount and time column names. Time is ignored if there is no amount column."""
    amount_column = next(
        (name for name in AMOUNT_COLUMN_NAMES if name in numeric_features), None
    )
    time_column = next(
        (name for name in TIME_COLUMN_NAMES if name in numeric_features), None
    )
    return amount_column, time_column if amount_column else None


def derived_feature_names(numeric_features: Sequence[str]) -> list[str]:
    """Return the newly added feature names. Input features with a derived name are overwritten."""
    amount_column, time_column = find_amount_and_time_columns(numeric_features)
    derived = (AMOUNT_FEATURES if amount_column else ()) + (
        HOURLY_FEATURES if time_column else ()
    )
    if conflicts := [
        name for name in set(numeric_features) - {*derived} if name.lower() in derived
    ]:
        raise ValueError(
            f"Rename or drop {conflicts}; Spark cannot tell them from {derived}."
        )
    return [name for name in derived if name not in numeric_features]


@dataclass(frozen=True)
class AmountFeatures:
    """Adds the log amount and the ratio of the amount to the training median."""

    amount_column: str
    median: float

    @classmethod
    def fit(cls, df: DataFrame, amount_column: str) -> AmountFeatures:
        summary = summarize_columns(df, [amount_column]).get(amount_column)
        return cls(amount_column, summary.quantile if summary else 1.0)

    def transform(self, df: DataFrame) -> DataFrame:
        amount = F.expr(nullable_double_sql(self.amount_column))
        feature_columns = amount_log(amount), relative_to(amount, F.lit(self.median))
        return df.withColumns(dict(zip(AMOUNT_FEATURES, feature_columns)))


@dataclass(frozen=True)
class HourlyFeatures:
    """Adds the hour of day, that hour's mean training amount and the amount's ratio to that mean.

    Hours with no training amounts and rows with a missing time fall back to the overall mean.
    """

    amount_column: str
    time_column: str
    overall_mean: float
    hour_means: list[float]
    hour_counts: list[int]

    @classmethod
    def fit(cls, df: DataFrame, amount_column: str, time_column: str) -> HourlyFeatures:
        totals_df = aggregate_hourly_amounts(df, amount_column, time_column)
        return cls.from_totals(totals_df, amount_column, time_column)

    @classmethod
    def from_totals(
        cls, totals_df: DataFrame, amount_column: str, time_column: str
    ) -> HourlyFeatures:
        """Build the lookup from the output of ``aggregate_hourly_amounts`` (at most 25 rows)."""
        stats_by_hour = {
            hour: (count, total) for hour, count, total in totals_df.collect() if count
        }
        n_amounts = sum(count for count, _ in stats_by_hour.values())
        overall_mean = sum(total for _, total in stats_by_hour.values()) / max(
            n_amounts, 1
        )
        hourly_stats = [
            stats_by_hour.get(hour, (0, 0.0)) for hour in range(HOURS_PER_DAY)
        ]
        means = [
            total / count if count else overall_mean for count, total in hourly_stats
        ]
        return cls(
            amount_column,
            time_column,
            overall_mean,
            means,
            [count for count, _ in hourly_stats],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        hour = _extract_hour(self.time_column)
        lookup = F.expr(double_array_literal(map(double_literal, self.hour_means)))
        mean = F.coalesce(lookup[hour], F.lit(self.overall_mean))
        feature_columns = (
            hour,
            mean,
            relative_to(F.expr(nullable_double_sql(self.amount_column)), mean),
        )
        return df.withColumns(dict(zip(HOURLY_FEATURES, feature_columns)))


def aggregate_hourly_amounts(
    df: DataFrame, amount_column: str, time_column: str
) -> DataFrame:
    """Count and sum the amounts by hour of day.

    Rows with a missing time are grouped under a null hour. Also supports streaming DataFrames.
    """
    amount = F.expr(nullable_double_sql(amount_column))
    return df.groupBy(_extract_hour(time_column).alias("hour")).agg(
        F.count(amount).alias("n_amounts"), F.sum(amount).alias("amount_total")
    )


def _extract_hour(time_column: str) -> Column:
    return hour_of_day(F.expr(nullable_double_sql(time_column)))
