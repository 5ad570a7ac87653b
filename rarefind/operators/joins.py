"""Broadcast and salted lookup joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rarefind.functions.sql_text import quote_identifier, make_unique_name
from rarefind.runtime import fits_broadcast, get_shuffle_partitions

ROWS_PER_SALT = 128
MAX_SALTED_KEYS = 65_536


def all_columns_salt(df: DataFrame) -> Column:
    """Return a struct of all atomic columns, for use as ``salt_source`` when rows have no id."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.struct(*map(quote_identifier, atomic_cols))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialised ``lookup_df``, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_source, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys to reduce skew.

    Rows with a hot key are salted by a hash of ``salt_source``, which should vary within the key.
    Only the hot keys' rows in ``lookup_df`` are replicated. The hot key list is broadcast and
    capped at ``MAX_SALTED_KEYS``; the remaining keys are not salted, since each accounts for less
    than ``1 / MAX_SALTED_KEYS`` of the rows. ``how`` must be an inner join or any left join.
    """
    existing_cols = [*df.columns, *lookup_df.columns]
    hash_col, n_salts_col, salt_col = (
        make_unique_name(name, existing_cols) for name in ("key_hash", "salts", "salt")
    )
    max_salts = F.lit(get_shuffle_partitions(df.sparkSession))
    hot_keys_df = F.broadcast(
        df.groupBy(F.xxhash64(*keys).alias(hash_col))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), hash_col)
        .limit(MAX_SALTED_KEYS)
        .select(
            hash_col,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias(
                n_salts_col
            ),
        )
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def with_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.withColumn(hash_col, F.xxhash64(*keys)).join(
            hot_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(hash_col, n_salts_col)

    salted_df = with_salt(df, F.pmod(F.xxhash64(salt_source), n_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def salted_join_known_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column,
    salt_source: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Salt and join on the keys matching ``is_hot_key``, for streams whose keys can't be counted."""
    salt_col = make_unique_name("salt", [*df.columns, *lookup_df.columns])
    n_salts = (
        F.when(is_hot_key, get_shuffle_partitions(df.sparkSession))
        .otherwise(1)
        .cast("bigint")
    )
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_source), n_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
