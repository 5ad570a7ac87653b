from __future__ import annotations

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarefind import runtime
from rarefind.functions.csv_fields import NULL_VALUES, split_fields
from rarefind.plans.ingest import ingest_uploads
from rarefind.queries import uploads
from rarefind.queries.inputs import UPLOAD_COLUMNS
from rarefind.runtime import create_local_df
from rarefind.sources.csv_files import CsvFiles, read_lines
from rarefind.sources.datasets import DataSource, load_labelled
from tests.support import assert_same_table, read_csv_folder, write_upload_files

FIELDS = st.text(alphabet='a,"\\ \t\u2028\U0001f381', max_size=5)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(FIELDS, min_size=1, max_size=5), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_stdlib_csv_writer(spark, records, quoting):
    records = [*records, ['",' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_local_df(
        spark, zip(buffer.getvalue().split("\r\n")[:-1]), "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(F.col("line"))).collect()
    ] == records


def test_type_inference_ignores_null_markers_but_not_other_strings(spark, tmp_path):
    records = [f'{marker},"{marker}",{marker},{marker}' for marker in NULL_VALUES]
    (tmp_path / "a.csv").write_text(
        "\n".join(["a,b,c,d", *records, '" 7",1e3,1,TRUE', "8,2,one"])
    )
    columns = CsvFiles.of(read_lines(spark, str(tmp_path))).common_columns()
    assert [column.type_name for column in columns] == [
        "bigint",
        "double",
        "string",
        "boolean",
    ]


def test_ingesting_split_files_matches_line_table_ingest(spark, data_dir, tmp_path):
    upload_dir = write_upload_files(data_dir, tmp_path / "uploads")
    output_dir = tmp_path / "output"
    expected = uploads.csv_ingest(spark, data_dir, str(output_dir)).toArrow()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        actual_df = ingest_uploads(
            read_lines(spark, upload_dir), str(output_dir), "Class", UPLOAD_COLUMNS
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_table(actual_df.toArrow(), expected)
    rejected = (
        uploads.csv_target_validation(spark, data_dir)
        .filter("status <> 'accepted'")
        .collect()
    )
    written = read_csv_folder(output_dir / "refused_files")
    assert sorted(written.status) == sorted(row.status for row in rejected)


def test_unions_files_by_column_name_regardless_of_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfTime,x,Class\r\n1,2,0\r\n1,2,0\r\n2,2,0\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"Class,x,shop\nfraud,2.5,web\n"))
    data = load_labelled(
        spark, DataSource(str(tmp_path), drop_columns=("Time", "unknown"))
    )
    assert data.features == ["x", "shop"]
    assert sorted(
        data.rows.select("label", "copies", "x", "shop", "missing_cells").collect()
    ) == [
        (0, 1, 2.0, None, 1),
        (0, 2, 2.0, None, 1),
        (1, 1, 2.5, "web", 1),
    ]


def test_parses_quoted_newlines_and_decimal_targets(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'note,x,Class\n" two\n""lines"" \\",1,1.0\n\n,NA,0.0\n'
    )
    (tmp_path / "b.csv").write_text('Class,note\n1,a 5" disk\n')
    data = load_labelled(spark, DataSource(str(tmp_path)))
    actual = sorted(data.rows.select("label", "note", "x").collect())
    assert actual == [
        (0, None, None),
        (1, ' two\n"lines" \\', 1),
        (1, 'a 5" disk', None),
    ]


def test_parses_multiline_records_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    notes = ["plain", "n,note\n\n7,x", '"\n"', 'a,"b"\n' * 40]
    records = [(n, notes[n % 4]) for n in range(200)]
    with (tmp_path / "a.csv").open("w") as file:
        csv.writer(file, lineterminator="\n").writerows([("n", "note"), *records])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    try:
        files = CsvFiles.of(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = (
        files.load(files.common_columns(), with_origin=True).sort("line_no").collect()
    )
    assert [(row.n, row.note) for row in actual] == records
    assert [row.line_no for row in actual[:5]] == [2, 3, 6, 8, 49]


def test_quoted_field_can_span_any_number_of_lines_if_closed(spark, tmp_path):
    records = [(1, 'a,"b"\n\n' * 60_000), (2, "plain")]
    with (tmp_path / "a.csv").open("w") as file:
        csv.writer(file, lineterminator="\n").writerows([("n", "note"), *records])
    (tmp_path / "b.csv").write_text('n,note\n1,"' + "open\n" * 120_000)
    files = CsvFiles.of(read_lines(spark, str(tmp_path))).parsed()
    validation_df = files.check_columns(["n", "note"])
    assert [row.status for row in validation_df.sort("file_id").collect()] == [
        "accepted",
        "open_quote",
    ]
    accepted = files.accepted(validation_df)
    assert sorted(accepted.load(accepted.common_columns()).collect()) == records


@pytest.mark.parametrize("records", ["1,5,a,0\n1,5,b,0", "1,5,a,0\n1,6,a,0", ",5,a,0"])
def test_rejects_null_or_conflicting_ids(spark, tmp_path, records):
    (tmp_path / "data.csv").write_text(f"id,x,memo,Class\n{records}")
    with pytest.raises(ValueError, match="null or names different rows"):
        load_labelled(
            spark, DataSource(str(tmp_path), drop_columns=("memo",), id_column="id")
        )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("x,class\n1,0", KeyError, "no_target"),
        ("x,Class\n1,0\n2,2", ValueError, "bad_target"),
        ("x,Class\n1,0,9", ValueError, "too_wide"),
        ("x,Class", ValueError, "No file has"),
        ('Class,x\n0,"broke\noff', ValueError, "open_quote"),
    ],
)
def test_invalid_input_raises_with_reason(spark, tmp_path, text, error, message):
    (tmp_path / "data.csv").write_text(text)
    with pytest.raises(error, match=message):
        load_labelled(spark, DataSource(str(tmp_path / "data.csv")))
