"""Preprocessing pipeline for raw columns: feature derivation, imputation, scaling and encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.names import to_original_name, to_internal_name
from rarefind.functions.sql_text import quote_identifier
from rarefind.models.amounts import (
    AmountFeatures,
    HourlyFeatures,
    find_amount_and_time_columns,
    derived_feature_names,
)
from rarefind.models.categorical import CategoryEncoder
from rarefind.models.numeric import NumericScaler
from rarefind.operators.cleaning import infer_column_roles
from rarefind.operators.quantiles import summarize_columns
from rarefind.runtime import run_concurrently, create_local_df
from rarefind.sources.csv_files import CsvColumn
from rarefind.sources.storage import read_json, write_json

NUMERIC_PREFIX = "num__"
CATEGORICAL_PREFIX = "cat__"


@dataclass(frozen=True, eq=False)
class Preprocessor:
    """Converts raw rows to a feature matrix: scaled numeric features, then one-hot indicators.

    ``columns`` records the source schema and column roles, so new files are parsed consistently.
    """

    amounts: AmountFeatures | None
    hourly: HourlyFeatures | None
    scaler: NumericScaler
    encoder: CategoryEncoder
    columns: tuple[CsvColumn, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        source_columns: Sequence[CsvColumn] = (),
    ) -> Preprocessor:
        """Fit all preprocessing steps. This scans the training data several times."""
        numeric, categorical = infer_column_roles(train.schema, features)
        numeric_steps, encoder = run_concurrently(
            train.sparkSession,
            [
                partial(_fit_numeric_steps, train, numeric),
                partial(CategoryEncoder.fit, train, categorical),
            ],
        )
        columns = {column.name: column for column in source_columns}
        for name, type_name in train.select(*map(quote_identifier, features)).dtypes:
            if type_name != "boolean":
                type_name = "double" if name in numeric else "string"
            original_name = to_original_name(name)
            header = (
                columns[original_name].header
                if original_name in columns
                else original_name
            )
            columns[original_name] = CsvColumn(
                header, original_name, type_name, is_feature=True
            )
        preprocessor = cls(*numeric_steps, encoder, tuple(columns.values()))
        if not preprocessor.width:
            raise ValueError(
                f"None of the features {list(features)} has a training value."
            )
        return preprocessor

    @property
    def width(self) -> int:
        """The number of columns in the feature matrix."""
        return self._first_slots()[-1]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a dense array."""
        one_hot_arrays = [
            _one_hot_array(f"hot_indexes[{i}]", category.n_indicators)
            for i, category in enumerate(self.encoder.features)
        ]
        features = F.concat(self.scaler.scaled_array(), *one_hot_arrays)
        return self._encoded(df).withColumn("features", features).drop("hot_indexes")

    def transform_sparse(self, df: DataFrame) -> DataFrame:
        """Add ``features`` with sparse one-hot indicators, or dense if no feature is categorical."""
        if not self.encoder.features:
            return self.transform(df)
        *offsets, width = self._first_slots()
        hot_exprs = (
            f"coalesce(hot_indexes[{i}] + {offset}, -1)"
            for i, offset in enumerate(offsets)
        )
        features = F.struct(
            self.scaler.scaled_array().alias("numbers"),
            F.expr(f"array({', '.join(hot_exprs)})").alias("hot"),
            F.lit(offsets[0]).alias("first_indicator"),
            F.lit(width - offsets[0]).alias("n_indicators"),
        )
        return self._encoded(df).withColumn("features", features).drop("hot_indexes")

    def transform_long(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot to one (``feature``, ``value``) row per numeric feature and active indicator."""

        def build_entry(name: Column, value_sql: str) -> Column:
            return F.struct(name.alias("feature"), F.expr(value_sql).alias("value"))

        numeric_entries = [
            build_entry(F.lit(NUMERIC_PREFIX + stats.feature), stats.scaled_sql())
            for stats in self.scaler.features
        ]
        indicator_entries = [
            build_entry(
                F.concat(
                    F.lit(f"{CATEGORICAL_PREFIX}{category.feature}_"), category.filled()
                ),
                f"if(hot_indexes[{i}] IS NULL, NULL, 1D)",
            )
            for i, category in enumerate(self.encoder.features)
        ]
        long_df = self._encoded(df).select(
            *keys, F.inline(F.array(*numeric_entries, *indicator_entries))
        )
        return long_df.dropna(subset="value")

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature matrix column: its ``slot``, names, role and source column."""
        numeric_df = create_local_df(
            spark,
            [
                (slot, NUMERIC_PREFIX + name, name, "numeric", name)
                for slot, name in enumerate(map(to_original_name, self.scaler.names))
            ],
            "slot int, feature_name string, report_name string, feature_role string, "
            "source_column string",
        )
        offsets_df = create_local_df(
            spark,
            [
                (category.feature, to_original_name(category.feature), first_slot)
                for category, first_slot in zip(
                    self.encoder.features, self._first_slots()
                )
            ],
            "source_column string, given_name string, first_slot int",
        )
        report_name = F.concat_ws("_", "given_name", "value")
        categorical_df = self.encoder.vocabulary.join(
            offsets_df, "source_column"
        ).select(
            F.col("first_slot") + F.col("hot_index"),
            F.concat(F.lit(CATEGORICAL_PREFIX), report_name),
            report_name,
            F.lit("categorical"),
            "given_name",
        )
        return numeric_df.union(categorical_df)

    def report_names(self, spark: SparkSession) -> list[str]:
        """Return the feature display names used in reports, in slot order."""
        if not self.encoder.features:
            return list(map(to_original_name, self.scaler.names))
        layout_rows = self.layout(spark).select("slot", "report_name").collect()
        return [name for _, name in sorted(layout_rows)]

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        self.encoder.save(spark, folder)
        steps = {"amounts": self.amounts, "hourly": self.hourly}
        payload = {name: asdict(step) for name, step in steps.items() if step}
        write_json(spark, payload, f"{folder}/derived.json")
        columns = [column._asdict() for column in self.columns]
        write_json(spark, columns, f"{folder}/columns.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        steps = read_json(spark, f"{folder}/derived.json")
        return cls(
            AmountFeatures(**steps["amounts"]) if "amounts" in steps else None,
            HourlyFeatures(**steps["hourly"]) if "hourly" in steps else None,
            NumericScaler.load(spark, folder),
            CategoryEncoder.load(spark, folder),
            tuple(
                CsvColumn(**column)
                for column in read_json(spark, f"{folder}/columns.json")
            ),
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        required_columns = [
            *self.scaler.names,
            *(category.feature for category in self.encoder.features),
        ]
        missing_columns = set(required_columns) - set(df.columns)
        columns_to_alias = [
            name for name in df.columns if to_internal_name(name) in missing_columns
        ]
        df = df.withColumns(
            {
                to_internal_name(name): F.col(quote_identifier(name))
                for name in columns_to_alias
            }
        )
        if self.amounts:
            df = self.amounts.transform(
                _filter_not_null(df, [self.amounts.amount_column])
            )
        if self.hourly:
            df = self.hourly.transform(_filter_not_null(df, [self.hourly.time_column]))
        return self.encoder.transform(_filter_not_null(df, required_columns))

    def _first_slots(self) -> list[int]:
        sizes = (category.n_indicators for category in self.encoder.features)
        return list(accumulate(sizes, initial=len(self.scaler.features)))


def _fit_numeric_steps(
    train: DataFrame, numeric: Sequence[str]
) -> tuple[AmountFeatures | None, HourlyFeatures | None, NumericScaler]:
    amount_col, time_col = find_amount_and_time_columns(numeric)
    if not amount_col:
        return None, None, NumericScaler.fit(train, numeric)
    hourly = HourlyFeatures.fit(train, amount_col, time_col) if time_col else None
    # Use a placeholder median of 1 and rescale the ratio's summary afterwards, so the same passes
    # compute both the median and the ratio's statistics.
    derived_df = AmountFeatures(amount_col, 1.0).transform(
        hourly.transform(train) if hourly else train
    )
    columns = [*numeric, *derived_feature_names(numeric)]
    summaries = summarize_columns(derived_df, columns)
    median = 1.0
    if amount_col in summaries:
        median = summaries[amount_col].quantile
        summaries["amount_to_median"] = summaries["amount_to_median"].divided_by(
            median or 1.0
        )
    return (
        AmountFeatures(amount_col, median),
        hourly,
        NumericScaler.from_summaries(summaries, columns),
    )


def _filter_not_null(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    available_columns = set(df.columns)
    missing_columns = [
        to_original_name(name)
        for name in required_columns
        if name not in available_columns
    ]
    if missing_columns:
        raise KeyError(
            f"The input lacks the columns {missing_columns}, which the model needs."
        )
    return df


def _one_hot_array(index: str, size: int) -> Column:
    leading_zeros = f"array_repeat(0D, {index})"
    trailing_zeros = f"array_repeat(0D, {size - 1} - {index})"
    return F.expr(
        f"coalesce(concat({leading_zeros}, array(1D), {trailing_zeros}), array_repeat(0D, {size}))"
    )
