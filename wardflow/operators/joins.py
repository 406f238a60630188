"""Shared helpers for null-safe, salted and broadcast joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_SALTS = 1024

# Conservative size estimate for a fixed-width value, or for the overhead of a string.
_BYTES_PER_VALUE = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_salt_count(df: DataFrame) -> int:
    """Return the salt count for a skewed key: one per shuffle partition, up to ``MAX_SALTS``."""
    return min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **totals: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Groups are salted by the column ``spread_by``. Each total is a partial aggregate paired with
    the function that combines the partial results, such as ``(F.count("*"), F.sum)``.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_salt_count(df)))
    )
    window = Window.partitionBy(*keys)
    totals_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(*[partial_agg.alias(name) for name, (partial_agg, _) in totals.items()])
        .withColumns(
            {name: combine(name).over(window) for name, (_, combine) in totals.items()}
        )
    )
    return join_null_safe(salted_df, totals_df, [*keys, "_salt"]).drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of all keys that would overload a shuffle partition.

    The result may include false positives. This takes a single pass with bounded memory per task
    and returns at most ``2 * MAX_SALTS`` hashes.
    """
    hashes_df = df.select(xxhash64(*keys).alias("hash"))
    return sorted(
        hashes_df.freqItems(["hash"], 1 / (2 * get_salt_count(df))).first()[0]
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    frequent: Sequence[int] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys of ``df`` to spread them across tasks.

    The salt is derived from the column ``spread_by``, and a skewed key's few ``lookup_df`` rows
    are replicated for each salt. ``frequent`` is an optional precomputed result of
    ``find_skewed_keys``; it affects only partitioning, never the join result.
    """
    frequent = find_skewed_keys(df, keys) if frequent is None else frequent
    num_salts = when(
        xxhash64(*keys).isin(list(frequent)), get_salt_count(df)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_membership_flag(
    df: DataFrame, name: str, value: Column, lookup_df: DataFrame, spread_by: Column
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``value`` is in ``lookup_df``.

    ``lookup_df`` must be materialized and have a single column of distinct values. It is
    broadcast if small enough; otherwise, skewed values are salted by ``spread_by``.
    """
    keyed_df = df.withColumns({"_key": value, "_spread": spread_by})
    flags_df = lookup_df.toDF("_key").withColumn(name, lit(True))
    if _is_broadcastable(lookup_df):
        joined_df = keyed_df.join(broadcast(flags_df), "_key", "left")
    else:
        joined_df = join_salted(keyed_df, flags_df, ["_key"], "_spread", "left")
    return joined_df.drop("_key", "_spread").withColumn(name, col(name).isNotNull())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within ``MAX_BROADCAST_BYTES``.

    ``df`` should be materialized and have only numeric, datetime and string columns. Broadcasting
    avoids shuffling the large side of a join. Above the limit, both sides are shuffled.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_BYTES_PER_VALUE * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
