"""Imputation and scaling of numeric features using training statistics."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.sql_text import (
    double_array_literal,
    double_literal,
    nullable_double_sql,
    quote_identifier,
)
from rarefind.operators.quantiles import ColumnSummary, summarize_columns
from rarefind.runtime import create_local_df
from rarefind.sources.storage import read_json, write_json


class NumericStats(NamedTuple):
    """A feature's median, and its mean and population standard deviation after imputation."""

    feature: str
    fill_value: float
    center: float
    spread: float
    n_values: int | None = None
    n_missing: int | None = None

    @classmethod
    def from_summary(cls, feature: str, summary: ColumnSummary) -> NumericStats:
        """Combine the moments of the observed and imputed values, avoiding an extra pass."""
        if not math.isfinite(summary.variance):
            raise ValueError(
                f"The feature {feature!r} has values that are infinite or too large."
            )
        counts = (summary.n_values, summary.n_missing)
        fill_value = summary.quantile
        if summary.is_constant:
            return cls(feature, fill_value, fill_value, 1.0, *counts)
        missing_rate = summary.n_missing / sum(counts)
        offset = fill_value - summary.mean
        stddev = math.sqrt(
            (1 - missing_rate) * (summary.variance + missing_rate * offset * offset)
        )
        return cls(
            feature,
            fill_value,
            summary.mean + missing_rate * offset,
            stddev or 1.0,
            *counts,
        )

    def filled_sql(self) -> str:
        return f"coalesce({nullable_double_sql(self.feature)}, {double_literal(self.fill_value)})"

    def scaled_sql(self) -> str:
        return f"({self.filled_sql()} - {double_literal(self.center)}) / {double_literal(self.spread)}"


@dataclass(frozen=True)
class NumericScaler:
    """Median imputation and standard scaling. Features without training values are dropped."""

    features: tuple[NumericStats, ...]
    dropped: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], rank_error: float | None = None
    ) -> NumericScaler:
        """Fit with exact medians, or with single-pass approximations within ``rank_error``."""
        return cls.from_summaries(
            summarize_columns(df, columns, rank_error=rank_error), columns
        )

    @classmethod
    def from_summaries(
        cls, summaries: Mapping[str, ColumnSummary], columns: Sequence[str]
    ) -> NumericScaler:
        retained_columns = [name for name in columns if name in summaries]
        return cls(
            tuple(
                NumericStats.from_summary(name, summaries[name])
                for name in retained_columns
            ),
            tuple(name for name in columns if name not in summaries),
        )

    @property
    def names(self) -> list[str]:
        return [stats.feature for stats in self.features]

    def impute(self, df: DataFrame) -> DataFrame:
        """Replace feature columns with their imputed values; dropped features become null."""
        return self._in_place(df, NumericStats.filled_sql)

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the feature columns; dropped features become null."""
        return self._in_place(df, NumericStats.scaled_sql)

    def scaled_array(self) -> Column:
        """Return the imputed and standardised features as a single array column."""
        return F.expr(
            double_array_literal(stats.scaled_sql() for stats in self.features)
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, with one row per retained feature."""
        schema = (
            "feature string, fill_value double, center double, spread double, "
            "n_values bigint, n_missing bigint"
        )
        return create_local_df(spark, self.features, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        features = [stats._asdict() for stats in self.features]
        payload = {"features": features, "dropped": self.dropped}
        write_json(spark, payload, f"{folder}/numeric.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NumericScaler:
        payload = read_json(spark, f"{folder}/numeric.json")
        features = tuple(NumericStats(**stats) for stats in payload["features"])
        return cls(features, tuple(payload["dropped"]))

    def _in_place(
        self, df: DataFrame, to_sql: Callable[[NumericStats], str]
    ) -> DataFrame:
        exprs = {stats.feature: to_sql(stats) for stats in self.features}
        exprs |= dict.fromkeys(self.dropped, "double(NULL)")
        return df.selectExpr(
            *(
                f"{exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
                for name in df.columns
            )
        )
