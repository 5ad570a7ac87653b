r"""Format conversations as training texts with a loss mask, using only DataFrame operations.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. To prevent control token injection, one backslash
is inserted between any ``<`` and a following ``|``, even if backslashes already separate them.
This escaping is reversible and leaves all other text unchanged. Roles are URL-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefind.llm.documents import text_or_empty
from rarefind.llm.reply_trees import select_best_branches
from rarefind.runtime import override_session_conf

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

PARTITION_BY_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def escape(text: Column) -> Column:
    """Escape every ``<|``, the prefix of all control tokens."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_chats(
    messages_df: DataFrame, branches_per_tree: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per selected branch, with its ``formatted`` text and ``loss_spans``.

    See ``select_best_branches`` for the input schema and selection rules. The spans mark the texts
    of ``trained_role`` as zero-based, end-exclusive code point offsets into ``formatted``. A null
    role or text is treated as empty. Other columns of ``messages_df`` are ignored.
    """
    # Spark normalizes floating-point keys, so grouping by the score would add another shuffle.
    branch_keys = ["tree_id", "branch"]
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    cumulative_window = Window.partitionBy(*branch_keys).orderBy("position")
    turns_df = (
        select_best_branches(messages_df, branches_per_tree)
        .withColumn("text", escape(text_or_empty()))
        .select(
            *branch_keys,
            "branch_score",
            "position",
            F.concat(header, "text", F.lit(TURN_END)).alias("written"),
            F.when(F.col("role") == trained_role, F.length("text")).alias("n_trained"),
        )
        .withColumn(
            "end", F.sum(F.length("written")).over(cumulative_window) - len(TURN_END)
        )
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "written")))
    span = F.struct((F.col("end") - F.col("n_trained")).alias("start"), "end")
    spans = F.collect_list(F.when(F.col("n_trained").isNotNull(), span))
    return turns_df.groupBy(*branch_keys).agg(
        F.any_value("branch_score").alias("branch_score"),
        F.array_join(sorted_turns["written"], "").alias("formatted"),
        F.sort_array(spans).alias("loss_spans"),
    )


def write_chats(chats_df: DataFrame, path: str) -> DataFrame:
    """Write formatted chats to a new Parquet table and read it back.

    If the messages are already partitioned by tree, as after ``turns_to_reply_trees``, the selected
    branches are shuffled to match. This avoids shuffling the texts by message and by branch.
    """
    spark = chats_df.sparkSession
    with override_session_conf(spark, PARTITION_BY_ALL_JOIN_KEYS, "false"):
        chats_df.write.parquet(path, compression="zstd")
    return spark.read.schema(chats_df.schema).parquet(path)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(raw_turn: Column) -> Column:
        header = F.substring_index(raw_turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(raw_turn, F.length(header) + 2)).alias("text"),
        )

    raw_turns = F.split(formatted, re.escape(TURN_END))
    return F.transform(F.array_remove(raw_turns, ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(F.substr(formatted, start + 1, end - start))

    return F.transform(loss_spans, extract_span)
