"""Remove boilerplate lines shared by many sites, such as notices, menus and licence lines.

Lines are classified by distinct site count, not frequency: a line repeated a million times on one
site is kept. Sites are counted with HyperLogLog sketches, which merge before the shuffle and have a
fixed size regardless of line frequency. Only lines whose estimate is close to the threshold are
recounted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefind.llm.documents import (
    text_digest,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from rarefind.operators.joins import lookup_join
from rarefind.sources.workspace import Workspace

# Estimates more than this many standard errors from the threshold skip the exact recount.
SKETCH_SAFETY_FACTOR = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add line counts.

    Text is split on line feeds and lines are matched exactly. Blank lines are always kept. All rows
    with a null site count as one site. ``n_lines`` is the original line count, and ``n_removed``
    is the number of lines removed. No rows are dropped: null text stays null, and text that loses
    all its lines becomes empty.
    """
    doc_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    lines_df = (
        docs.select(doc_key.alias("identity"), F.xxhash64(site).alias("site"), "text")
        .select(
            "identity",
            "site",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("line", text_digest("line"))
    )
    with Workspace(docs.sparkSession, "boilerplate") as workspace:
        lines_df = workspace.step(lines_df)
        boilerplate_df = _find_boilerplate_lines(
            lines_df, min_sites, sketch_bits, workspace
        )
        removals_df = workspace.result(
            lookup_join(lines_df, boilerplate_df, ["line"], "identity", "left_semi")
            .groupBy("identity")
            .agg(F.collect_set("line_no").alias("removed"))
        )

    wrapped_df = wrap_documents(docs, identity=doc_key)
    wrapped_df = lookup_join(
        wrapped_df, removals_df, ["identity"], "doc.doc_id", "left"
    )
    wrapped_df = wrapped_df.withColumn(
        "lines", F.split(text_or_empty("doc.text"), "\n")
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cleaned_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(cleaned_text)
    line_counts = {
        "n_lines": F.when(F.col("doc.text") != "", F.size("lines")).otherwise(0),
        "n_removed": F.zeroifnull(F.array_size("removed")),
    }
    wrapped_df = wrapped_df.withColumns(
        {**line_counts, "doc": F.col("doc").withField("text", text)}
    )
    return unwrap_documents(
        wrapped_df, {name: F.col(name).cast("bigint") for name in line_counts}
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int, workspace: Workspace
) -> DataFrame:
    """Return the digests of lines that appear on at least ``min_sites`` distinct sites."""
    error_margin = max(
        1.5, min_sites * SKETCH_SAFETY_FACTOR * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimates_df = workspace.step(
        lines_df.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
                "n_sites"
            )
        )
        .filter(F.col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + error_margin
    borderline_df = estimates_df.filter(~is_above_margin).select("line")
    confirmed_df = (
        lookup_join(lines_df, borderline_df, ["line"], "identity", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return workspace.step(
        estimates_df.filter(is_above_margin).unionByName(confirmed_df).select("line")
    )
