"""Helpers for selecting corpus columns and applying operator results to documents."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, row_number

from throttlescope.operators.frames import aggregate, project, repartition_if_small
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DOCUMENT_KEY = "concat_ws(' ', doc_id, xxhash64(text))"


def select_texts(documents: DataFrame, **columns: str) -> DataFrame:
    """Select `doc_id`, the named expressions and `text`, replacing null text with an empty string.

    Small inputs are repartitioned to use all cores. Each Arrow batch sent to Python has several
    off-heap copies, so batches are capped at 4 MB unless the session already sets a limit.
    """
    conf = documents.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, "4m"))
    projection = {
        "doc_id": "CAST(doc_id AS bigint)",
        **columns,
        "text": "coalesce(text, '')",
    }
    return repartition_if_small(project(documents, **projection))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`.

    Spark may otherwise inline the value into a lambda and recompute it for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def hash_sample(df: DataFrame, key: str, sample_size: int, total_rows: int) -> pa.Table:
    """Collect a deterministic sample of up to `sample_size` rows, selected by hashing `key`.

    Rows are prefiltered to keep the final stage's input small regardless of the number of tasks.
    """
    bucket_expr = f"pmod(xxhash64({key}), {max(total_rows, 1)})"
    prefiltered_df = df.filter(f"{bucket_expr} < {2 * sample_size + 64}")
    return prefiltered_df.orderBy(expr(bucket_expr), key).limit(sample_size).toArrow()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded_ids`. Rows with a null ID are kept."""
    return _join_ids(documents, excluded_ids, "left_anti")


class DistinctTexts:
    """A deduplicated corpus that treats each distinct (`doc_id`, `text`) pair as a document.

    `rows` contains one row per pair, plus all rows with a null ID. Each pair gets a surrogate ID
    ordered by `doc_id` and then `text`, with nulls last. If no ID has multiple texts, `doc_id`
    itself is used. Duplicate IDs are detected from the `doc_id` column alone, so only their texts
    need to be sorted.
    """

    def __init__(self, documents: DataFrame):
        self.rows, self._numbers = documents, None
        id_counts = aggregate(
            documents.select("doc_id"), ["doc_id"], copies="count(doc_id)"
        )
        duplicate_ids = materialize(id_counts.filter("copies > 1"))
        if duplicate_ids.isEmpty():
            return
        row_num_col = unique_column_name(documents, "copy_number")
        row_num = row_number().over(
            Window.partitionBy("doc_id", "text").orderBy("doc_id")
        )
        ranked_df = _join_ids(documents, duplicate_ids, "left_semi").withColumn(
            row_num_col, row_num
        )
        deduped_df = materialize(
            ranked_df.filter(f"{row_num_col} = 1").drop(row_num_col)
        )
        remaining_df = apply_to_rows_with_id(
            documents, lambda df: exclude_ids(df, duplicate_ids)
        )
        self.rows = remaining_df.union(deduped_df)
        if deduped_df.count() > duplicate_ids.count():
            unique_id_keys = project(
                remaining_df.filter("doc_id IS NOT NULL"),
                "doc_id",
                key=_DOCUMENT_KEY,
                text="NULL",
            )
            keys = project(deduped_df, "doc_id", key=_DOCUMENT_KEY, text="text").union(
                unique_id_keys
            )
            sorted_keys = keys.orderBy("doc_id", asc_nulls_last("text"))
            id_mapping = project(
                sorted_keys, "doc_id", "key", number="monotonically_increasing_id()"
            )
            self._numbers = materialize(id_mapping)

    def numbered(self) -> DataFrame:
        """Return the surrogate ID (as `doc_id`) and `text` of each document with a non-null ID."""
        non_null_df = self.rows.select("doc_id", "text").filter("doc_id IS NOT NULL")
        return project(
            self.with_number(non_null_df, "number"), "number AS doc_id", "text"
        )

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the surrogate ID as `output_col` to corpus rows with a non-null `doc_id`."""
        if self._numbers is None:
            return df.withColumn(output_col, col("doc_id"))
        join_key = unique_column_name(df, f"{output_col}_key")
        id_mapping = self._numbers.select("key", "number").toDF(join_key, output_col)
        return df.join(id_mapping, expr(f"{_DOCUMENT_KEY} = {join_key}")).drop(join_key)

    def with_ids(self, df: DataFrame, first_col: str, second_col: str) -> DataFrame:
        """Map the surrogate IDs in two columns back to the original document IDs."""
        if self._numbers is None:
            return df
        for id_col, other_col in ((first_col, second_col), (second_col, first_col)):
            id_mapping = self._numbers.select("number", "doc_id").toDF(
                id_col, "given_id"
            )
            joined_df = lookup_join(df, id_mapping, id_col, identity=other_col)
            df = joined_df.withColumn(id_col, col("given_id").cast("bigint")).drop(
                "given_id"
            )
        return df


def apply_to_rows_with_id(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to rows with a non-null `doc_id` and pass the rest through unchanged."""
    return transform(documents.filter("doc_id IS NOT NULL")).union(
        documents.filter("doc_id IS NULL")
    )


def with_edited_text(documents: DataFrame, edited_text: Column) -> DataFrame:
    """Replace `text` where `edited_text` is not null, and update `n_chars` if that column exists."""
    temp_col = unique_column_name(documents, "edited_text")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        length = F.length(temp_col).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return (
        documents.withColumn(temp_col, edited_text).withColumns(updates).drop(temp_col)
    )


def _join_ids(documents: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(documents, "listed_id")
    return documents.join(
        project(ids_df, **{join_key: "doc_id"}), col("doc_id") == col(join_key), how
    )
