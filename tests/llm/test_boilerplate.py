from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from rarefind.llm import queries, queries_sql
from rarefind.llm.boilerplate import remove_boilerplate
from rarefind.sources.tables import table_path
from tests.llm.corpus import collect_sorted_by_doc_id, make_documents_df
from tests.support import assert_same_table


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        *[("a", "one site's footer")] * 30,
        ("a", "shared\nfirst\n\nshared\ntwo sites"),
        ("b", "two sites\n\nshared\n"),
        (None, "shared"),
        (None, "\nShared"),
        ("c", None),
        ("c", ""),
    ]
    sources, texts = zip(*rows)
    cleaned = collect_sorted_by_doc_id(
        remove_boilerplate(
            make_documents_df(spark, texts, sources=sources), min_sites=3
        )
    )
    assert [
        (row["text"], row["n_lines"], row["n_removed"]) for row in cleaned[29:]
    ] == [
        ("one site's footer", 1, 0),
        ("first\n\ntwo sites", 5, 2),
        ("two sites\n\n", 4, 1),
        ("", 1, 1),
        ("\nShared", 2, 0),
        (None, 0, 0),
        ("", 0, 0),
    ]


def test_threshold_is_exact_despite_sketch_error(spark):
    def make_page(site: int, site_counts: range) -> str:
        return "\n".join(
            f"on {n_sites} sites" for n_sites in site_counts if site < n_sites
        )

    docs = make_documents_df(
        spark, [make_page(site, range(10, 900, 2)) for site in range(900)]
    )
    cleaned = collect_sorted_by_doc_id(
        remove_boilerplate(docs, F.col("doc_id"), min_sites=400, sketch_bits=7)
    )
    assert [row["text"] for row in cleaned] == [
        make_page(site, range(10, 400, 2)) for site in range(900)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
        )
        expected = connection.sql(queries_sql.WITHOUT_BOILERPLATE).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_table(queries.without_boilerplate(spark, data_dir).toArrow(), expected)
