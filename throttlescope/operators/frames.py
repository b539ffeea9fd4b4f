"""Helpers to transform, size and partition DataFrames. Expressions are Spark SQL strings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from throttlescope.functions.syntax import explode_records, alias_expressions, sum_of
from throttlescope.schemas import Columns

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 128 * 2**10

# Rows can expand to 50x their on-disk size in a task's hash tables and sort buffers.
_TARGET_PARTITION_BYTES = 8 * 2**20

# Spark reports roughly this size or more for a source without statistics.
_UNKNOWN_SIZE_BYTES = 2**62

# Per-row hash table overhead, excluding the values.
_HASH_ENTRY_BYTES = 64


def project(df: DataFrame, /, *kept: str, **expressions: object) -> DataFrame:
    """Select the `kept` columns and named expressions. Expressions may reference earlier ones."""
    return df.selectExpr(*kept, *alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: object) -> DataFrame:
    """Add new columns. Expressions may reference earlier ones."""
    if conflicts := expressions.keys() & df.columns:
        raise ValueError(f"the input already has the columns {sorted(conflicts)}")
    return project(df, "*", **expressions)


def aggregate(df: DataFrame, by: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by the `by` columns and compute the named aggregates."""
    return df.groupBy(*by).agg(*map(F.expr, alias_expressions(expressions)))


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the columns in `schema`, matched by name and cast to their declared types."""
    return project(
        df, **{name: f"CAST({name} AS {dtype})" for name, dtype in schema.items()}
    )


def add_missing_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Add any columns in `schema` that are missing from `df` as typed nulls."""
    missing = [name for name in schema if name not in df.columns]
    return with_columns(
        df, **{name: f"CAST(NULL AS {schema[name]})" for name in missing}
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    null_exprs = alias_expressions(
        {name: f"CAST(NULL AS {dtype})" for name, dtype in schema.items()}
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from constant expressions, entirely in the JVM."""
    return spark.sql(f"SELECT {explode_records(records)}")


def add_placeholder_rows(
    df: DataFrame, keys: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Add a row of nulls for each key, so that an aggregation includes empty groups."""
    return df.unionByName(
        create_literal_df(df.sparkSession, keys), allowMissingColumns=True
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by` with nulls first.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    first_rows = aggregate(
        df, key, winner=f"min(struct({', '.join([*order_by, *other_columns])}))"
    )
    return project(
        first_rows, *[name if name in key else f"winner.{name}" for name in df.columns]
    )


def filter_without_pushdown(
    df: DataFrame, condition: str, columns: Iterable[str]
) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown, and select `columns`.

    A regular filter is pushed below the projections it depends on, which duplicates all their
    parsing inside the predicate. A generator that emits zero or one rows is not pushed down.
    """
    return project(
        df, f"inline(if({condition}, array(struct({', '.join(columns)})), NULL))"
    )


def select_with_codegen_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` and force a method boundary in Spark's generated code.

    Otherwise a long chain of projections compiles to a single method, and the JVM runs methods
    over 8000 bytes in its much slower interpreter instead of JIT-compiling them.
    """
    return filter_without_pushdown(df, "true", columns)


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, counting duplicates and ignoring order."""
    signed_rows = with_columns(left, side=1).unionByName(with_columns(right, side=-1))
    return (
        aggregate(signed_rows, left.columns, balance="sum(side)")
        .filter("balance != 0")
        .isEmpty()
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all sources `df` reads. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def measure_memory_bytes(df: DataFrame) -> int:
    """Measure the memory needed for a hash table of the rows in `df`. Triggers a Spark job."""
    size_exprs = (
        _value_bytes_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        aggregate(df, [], size=f"sum({_HASH_ENTRY_BYTES}L + {sum_of(size_exprs)})")
        .first()
        .size
        or 0
    )


def _value_bytes_expr(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return sum_of(
            [
                "16",
                *(_value_bytes_expr(f"{expr}.`{f.name}`", f.dataType) for f in dtype),
            ]
        )
    if isinstance(dtype, ArrayType):
        element_bytes = _value_bytes_expr("item", dtype.elementType)
        return (
            f"nvl(aggregate({expr}, 24L, (total, item) -> total + {element_bytes}), 8)"
        )
    if isinstance(dtype, StringType | BinaryType):
        return f"nvl(16 + octet_length({expr}), 8)"
    return "8"


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by `partition_column`, so that a partitioned write produces few files.

    Spark splits partitions that are too large for one task. Small inputs still use all cores,
    since file creation dominates their write time.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism, partition_column)
    return df.hint("rebalance", partition_column)


def repartition_by_size(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the input to limit partition size.

    Spark sizes tasks by compressed bytes, a poor guide for stages that hold nearly every row in
    memory. A downstream aggregation whose grouping includes `key` needs no further shuffle.
    """
    input_bytes = estimate_input_bytes(df)
    if (
        df.sparkSession.sparkContext.defaultParallelism * _TARGET_PARTITION_BYTES
        < input_bytes
        < _UNKNOWN_SIZE_BYTES
    ):
        return df.repartition(input_bytes // _TARGET_PARTITION_BYTES, *key)
    return df.repartition(*key)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to be split, to parallelize expensive row-wise work.

    Larger inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(parallelism, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and input_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )
