"""Compare the highest-variance features across the hybrid model's prediction outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefind.functions.names import to_original_name
from rarefind.functions.sql_text import quote_identifier, make_unique_name
from rarefind.models.amounts import derived_feature_names
from rarefind.operators.cleaning import infer_column_roles
from rarefind.operators.confusion import outcome_counts, with_outcome
from rarefind.operators.diagnostics import (
    DENSITY_BINS,
    feature_density,
    top_variance_features,
)
from rarefind.plans.fitting import classify, fit_models
from rarefind.plans.preparation import prepare_hybrid_data
from rarefind.plans.settings import DEFAULT_SETTINGS, Settings
from rarefind.runtime import materialize
from rarefind.sources.datasets import DataSource, load_labelled
from rarefind.sources.sinks import write_csv, write_report, write_table


def analyze_errors(
    spark: SparkSession,
    source: DataSource,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the hybrid model and write its test outcomes, outcome counts and feature densities.

    Returns the densities of the six numeric features with the highest variance in the test set,
    before scaling and imputation. Derived features are included and booleans are excluded.
    """
    prepared = prepare_hybrid_data(load_labelled(spark, source), settings)
    hybrid = fit_models(prepared, ["hybrid"])["hybrid"]
    numeric_cols, _ = infer_column_roles(
        prepared.data.rows.schema, prepared.data.features
    )
    derived_cols = derived_feature_names(numeric_cols)
    added_cols = [
        *derived_cols,
        "true_label",
        "predicted_label",
        "predicted_probability",
        "outcome",
    ]
    outcomes_df = with_outcome(classify(hybrid, prepared.test)).select(
        *prepared.id_columns,
        *map(quote_identifier, prepared.data.features),
        *added_cols,
    )
    output_names = {
        name: make_unique_name(to_original_name(name), added_cols)
        for name in prepared.data.features
    }
    written_df = write_table(
        outcomes_df.withColumnsRenamed(output_names), output_dir, "error_rows"
    )
    df = written_df.toDF(*outcomes_df.columns)
    counts_df = outcome_counts(df, [])
    write_report(counts_df, output_dir, "error_outcome_counts", "size_rank")

    dtypes = dict(df.dtypes)
    candidate_cols = [
        name for name in [*numeric_cols, *derived_cols] if dtypes[name] != "boolean"
    ]
    top_features = [
        row.feature
        for row in sorted(top_variance_features(df, candidate_cols, []).collect())
    ]
    densities_df = feature_density(df, top_features, []).replace(
        output_names, subset="feature"
    )
    densities_df = materialize(_with_bin_edges(densities_df, counts_df))
    sorted_df = densities_df.repartition("feature").sortWithinPartitions(
        "feature", "outcome", "bin"
    )
    write_csv(sorted_df, output_dir, "feature_densities", "feature")
    return densities_df


def _with_bin_edges(densities_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    def build_edge_expr(bin_index: str) -> str:
        interior_edge = (
            f"range_low + (range_high - range_low) * ({bin_index}) / {DENSITY_BINS}"
        )
        return f"if({bin_index} = {DENSITY_BINS}, range_high, {interior_edge})"

    totals_df = counts_df.select("outcome", F.col("n_rows").alias("outcome_rows"))
    edge_exprs = (
        f"{build_edge_expr('bin')} AS bin_low",
        f"{build_edge_expr('bin + 1')} AS bin_high",
    )
    return densities_df.join(totals_df, "outcome").selectExpr(
        "feature", "outcome", "bin", *edge_exprs, "n_rows", "density", "outcome_rows"
    )
