"""Naive reference implementations of the library's calculations, and comparison helpers."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rarefind.models.trees import Node, Tree
from rarefind.runtime import create_local_df
from rarefind.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def read_deduplicated_table(data_dir: str, name: str, key: str) -> pd.DataFrame:
    pdf = pd.read_parquet(table_path(data_dir, name))
    return pdf.drop_duplicates(key).sort_values(key, ignore_index=True)


def read_csv_folder(folder: Path) -> pd.DataFrame:
    paths = sorted(folder.glob("*.csv"))
    parts = [pd.read_csv(path, float_precision="round_trip") for path in paths]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def make_features_df(
    spark: SparkSession, matrix: np.ndarray, labels: Sequence[int] = ()
) -> DataFrame:
    labels = np.asarray(labels, dtype=int).tolist() or [0] * len(matrix)
    rows = zip(range(len(matrix)), labels, np.asarray(matrix, dtype=float).tolist())
    return create_local_df(
        spark, rows, "row_id bigint, label int, features array<double>"
    )


def standardise(train_pdf: pd.DataFrame, pdf: pd.DataFrame | None = None) -> np.ndarray:
    medians = train_pdf.median().dropna()
    imputed_train = train_pdf[medians.index].fillna(medians)
    stddevs = imputed_train.std(ddof=0).where(imputed_train.nunique() > 1, 1.0)
    imputed = imputed_train if pdf is None else pdf[medians.index].fillna(medians)
    return ((imputed - imputed_train.mean()) / stddevs).to_numpy()


def add_amount_features(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(
        amount_log=np.log1p(pdf.amount.where(pdf.amount > -1)),
        amount_to_median=pdf.amount / (train_pdf.amount.median() or 1.0),
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
    return float(pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None


def find_leaf(tree: Tree, row: Sequence[float]) -> Node:
    node = tree[0]
    while not node.is_leaf:
        node = tree[node.left if row[node.slot] < node.threshold else node.right]
    return node


def margins(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    return np.array(
        [sum(find_leaf(tree, row).leaf_value for tree in trees) for row in matrix],
        float,
    )


def make_nonlinear_dataset(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate six features with tied values and a noisy, imbalanced label based on the first three."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, 6)).round(1)
    clean_labels = (matrix[:, 0] * matrix[:, 1] > 1.2) | (matrix[:, 2] > 1.6)
    return matrix, (clean_labels ^ (rng.random(n_rows) < 0.01)).astype(int)


def write_upload_files(data_dir: str, folder: Path) -> str:
    folder.mkdir()
    lines = pd.read_parquet(table_path(data_dir, "csv_lines")).sort_values("line_no")
    for file_id, texts in lines.groupby("file_id").line_text:
        (folder / f"{file_id}.csv").write_text("\n".join(texts), encoding="utf-8")
    return str(folder)
