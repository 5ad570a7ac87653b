"""Derive an edge-case dataset from a regular one while respecting the tables' constraints."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rarefind.sources.tables import SCHEMAS, table_path

NAN = float("nan")

# Synthetic CSV uploads, several of them intentionally malformed.
EDGE_CASE_UPLOADS = [
    [
        "",
        "",
        "Class,Amount,memo",
        "",
        '\tYes ," 1.5e2 ","say ""hi"", \\"',
        "no,.5",
        "0,5.,NA ",
    ],
    [
        "payment_id,is_member,Class",
        "9223372036854775808,tRuE,1",
        "+7, true,0",
        "1.0,t,legit",
    ],
    ['"a,b",,Class', ',,"fraud"', '"","""",0', "0x10,1e,1", "1d,Infinity,1"],
    ["Amount,Class", "1,0,", "2,maybe"],
    ["Amount,Class", "1", "2,null"],
    ["Amount, Class", "1,0"],
    ["Class"],
    [""],
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding hot keys, ties and other edge cases.

    These include constant and all-null columns, unusual strings and single-row groups.
    """
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        transform = _TABLE_TRANSFORMS.get(name)
        if transform:
            table = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        pq.write_table(table, table_path(str(output_dir), name), row_group_size=200)
    return str(output_dir)


def _add_card_duplicates(rows: list[dict]) -> list[dict]:
    for row in rows:
        key = row.get("delivery_id", row["txn_id"])
        row.update(v5=None, v6=0.1, v7=float(key % 2))
        if key % 7 == 0:
            row.update(
                amount=[-1.0, 0.0, NAN][key % 3],
                time_s=-row["time_s"],
                merchant_id=None,
            )
    return rows + [rows[0] | {"v5": NAN}] * (len(rows) // 2)


def _add_payment_duplicates(rows: list[dict]) -> list[dict]:
    categories = [
        "",
        " ",
        "\u00e9",
        "e\u0301",
        "\uffee",
        "\U0001f381",
        "num__x",
        "a'b\\",
        "A",
        "a",
    ]
    for row in rows:
        key = row["payment_id"]
        row["category"] = categories[key % len(categories)] if key % 11 else None
        if key % 5 < 3:
            row["amount"] = 0.0
        if "verdict" in row:
            row.update(country=None, verdict=f"\u00a0{row['verdict']}\u2003\n")
            row["time_s"] = [-1.0, 0.0, 3600.0, NAN, 86400.0][key % 5]
    return rows + rows[:1] * (len(rows) // 2)


def _keep_predictions_unchanged(rows: list[dict]) -> list[dict]:
    groups = {
        (1, "hybrid"): [(1, 0, 0.5)],
        (2, "hybrid"): [(0, 0, 0.0), (0, 0, 0.0)],
        (3, "baseline"): [(1, 1, 1.0), (0, 1, 1.0), (1, 0, 0.05), (0, 0, 5e-324)],
        (-(2**63), "ablation"): [(1, 1, 0.95), (1, 1, 0.1 + 0.2)],
    }
    txn_ids = sorted({row["txn_id"] for row in rows})
    for (run_id, model), predictions in groups.items():
        for txn_id, (true_label, predicted_label, probability) in zip(
            txn_ids, predictions
        ):
            labels = {
                "true_label": true_label,
                "predicted_label": predicted_label,
                "anomaly_flag": 1,
            }
            scores = {"predicted_probability": probability, "anomaly_score": NAN}
            rows.append(
                {"run_id": run_id, "model": model, "txn_id": txn_id} | labels | scores
            )
    return rows


def _add_upload_lines(rows: list[dict]) -> list[dict]:
    return rows + [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(EDGE_CASE_UPLOADS)
        for line_no, text in enumerate(lines, 1)
    ]


_TABLE_TRANSFORMS = {
    "card_txns": _add_card_duplicates,
    "card_feed": _add_card_duplicates,
    "payments": _add_payment_duplicates,
    "new_payments": _add_payment_duplicates,
    "saved_predictions": _keep_predictions_unchanged,
    "csv_lines": _add_upload_lines,
}
