"""Join strategies for skewed keys and for inputs of very different sizes.

A side is broadcast only after a size check, and every join has a fallback for larger inputs.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from throttlescope.operators.frames import (
    aggregate,
    estimate_input_bytes,
    measure_memory_bytes,
    project,
)
from throttlescope.runtime import materialize, staged

# Minimum broadcast threshold (on-disk size) for dimension tables, which do not grow with the tests.
DIMENSION_BROADCAST_BYTES = 32 * 2**20

# Memory limit for any broadcast. Memory use is measured unless the files are so small that they
# would have to expand by more than `_MAX_EXPANSION_FACTOR` to exceed the limit.
MAX_BROADCAST_BYTES = 256 * 2**20
_MAX_EXPANSION_FACTOR = 128

# ID columns for tests, addresses and lines, in order of preference.
_ROW_ID_COLUMNS = ("test_id", "ip", "line_no")

_HOT_KEY_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_SALTS_PER_PARTITION = 8
_DIMENSION_SALTS = 16


def can_broadcast(df: DataFrame, min_threshold_bytes: int = 0) -> bool:
    """Return whether `df` is small enough to broadcast; always false if broadcasts are disabled.

    Its sources must fit within the session's broadcast threshold or `min_threshold_bytes`, and `df`
    itself within `MAX_BROADCAST_BYTES`. Spark estimates a join's size as the product of its inputs,
    so it would only discover that a joined lookup is small after shuffling the other side.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    input_bytes = estimate_input_bytes(df)
    if threshold < 0 or input_bytes > max(threshold, min_threshold_bytes):
        return False
    fits_worst_case = input_bytes * _MAX_EXPANSION_FACTOR <= MAX_BROADCAST_BYTES
    return fits_worst_case or measure_memory_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow, stored DataFrame for broadcast if it fits, to avoid shuffling wider rows."""
    return broadcast(df) if can_broadcast(df, DIMENSION_BROADCAST_BYTES) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    identity: str | None = None,
) -> DataFrame:
    """Join `rows` on `key` to a lookup that grows with the data, such as a per-address table.

    A small lookup is broadcast to avoid shuffling `rows`. A large one uses a shuffle join with
    salted hot keys, so that no single task receives all rows of a hot key.
    `how` is "inner", "left", "left_semi" or "left_anti", and `identity` names the column that
    distinguishes rows with the same key.
    """
    if can_broadcast(lookup):
        return _join(rows, broadcast(lookup), key, how)
    identity = identity or _find_row_id_column(rows, key)
    if not identity:
        return _join(rows, lookup, key, how)
    return _salted_join(rows, lookup, key, how, identity, salts_by_share(rows, key))


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    residual: str = "true",
) -> DataFrame:
    """Join `rows` on `key` and a `residual` condition to a table that does not grow with the data.

    A dimension too large to broadcast is still cheap to replicate, so every key is salted.
    """
    if can_broadcast(dimension, DIMENSION_BROADCAST_BYTES):
        return _join(rows, broadcast(dimension), key, how, residual)
    identity = _find_row_id_column(rows, key)
    if not identity:
        return _join(rows, dimension, key, how, residual)
    return _salted_join(
        rows, dimension, key, how, identity, lit(_DIMENSION_SALTS), residual
    )


def salts_by_share(rows: DataFrame, key: str) -> Column:
    """Return the salt count for each key, proportional to its frequency in a sample of `rows`.

    Keys that fill less than half a partition are not salted. Since key shares sum to one, there are
    at most 2 hot keys and 16 salts per partition. Salt counts affect the shuffle, never the result.
    """
    return estimate_salt_counts(sample_for_hot_keys(rows.select(key)), key)


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Sample enough rows to detect the keys that would overload a task."""
    return rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)


def estimate_salt_counts(sample: DataFrame, key: str) -> Column:
    """Like `salts_by_share`, but takes `sample_for_hot_keys` output, for expensive inputs."""
    num_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = aggregate(sample, [key], n="count(*)")
    share = col("n") / aggregate(counts, [], total="sum(n)").scalar()
    key_sizes = counts.filter(f"n >= {_MIN_SAMPLED_ROWS}").select(
        key, (num_partitions * share).alias("filled")
    )
    keys_by_salt_count = defaultdict(list)
    for value, partitions_filled in key_sizes.filter("filled >= 0.5").collect():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(_SALTS_PER_PARTITION * partitions_filled))
        ].append(value)
    salt_count = when(col(key).isNull(), _SALTS_PER_PARTITION * num_partitions)
    for count, keys in keys_by_salt_count.items():
        salt_count = salt_count.when(col(key).isin(keys), count)
    return salt_count.otherwise(1)


def anti_join_existing(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose `key` is not in `existing`. Requires at most a few rows per key.

    A small batch is checked against a large stored table without shuffling that table.
    """
    existing = project(existing, *key)
    incoming_keys = project(rows, *key)
    if not can_broadcast(existing) and can_broadcast(incoming_keys):
        existing = existing.join(broadcast(incoming_keys), list(key), "left_semi")
    return rows.join(existing, list(key), "left_anti")


@contextmanager
def narrowed(table: DataFrame, rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a subset of a large table that includes every row whose `key` occurs in `rows`.

    If there are few such keys, the table is scanned once and only matching rows reach later joins.
    """
    if can_broadcast(table):
        yield table
        return
    with staged(rows.select(key).distinct()) as keys:
        if can_broadcast(keys, DIMENSION_BROADCAST_BYTES):
            with staged(_join(table, broadcast(keys), key, "left_semi")) as matches:
                yield matches
        else:
            yield table


def filter_frequent_keys(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep the rows whose non-null `key` occurs at least `min_rows` times."""
    counts = aggregate(rows, [key], key_rows="count(*)")
    # Materialize the frequent keys so their size is known, which usually allows a broadcast.
    frequent_keys = materialize(counts.filter(f"key_rows >= {min_rows}").select(key))
    join_fn = (
        dimension_join
        if can_broadcast(frequent_keys, DIMENSION_BROADCAST_BYTES)
        else lookup_join
    )
    return join_fn(rows, frequent_keys, key, "left_semi")


def _join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, residual: str = "true"
) -> DataFrame:
    condition = expr(f"{key} = _key AND ({residual})")
    return rows.join(lookup.withColumnRenamed(key, "_key"), condition, how).drop("_key")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    identity: str,
    salt_count: Column,
    residual: str = "true",
) -> DataFrame:
    """Join with each key spread over `salt_count` salts, replicating the lookup rows per salt.

    The salt is a hash of the `identity` column, so it is deterministic across task retries.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(identity), salt_count))
    replicated = lookup.withColumn("_copy", explode(sequence(lit(0), salt_count - 1)))
    return _join(salted, replicated, key, how, f"_salt = _copy AND ({residual})").drop(
        "_salt", "_copy"
    )


def _find_row_id_column(rows: DataFrame, key: str) -> str | None:
    """Find a column that distinguishes rows with the same key. Without one, keys have few rows."""
    return next(
        (name for name in _ROW_ID_COLUMNS if name in rows.columns and name != key), None
    )
