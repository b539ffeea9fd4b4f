"""Read text files into DataFrames with line numbers."""

from pyspark.sql import DataFrame, SparkSession

from throttlescope.operators.frames import aggregate, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files or folders as `file_name`, `line_no` (1-based) and `line` columns.

    LF is the only line separator. Large files are read in splits, so lines are numbered within
    each split and then offset by the line count of the preceding splits.
    """
    # Materialize to read the files only once, since Spark may split them differently on a rescan.
    lines_df = materialize(
        project(
            spark.read.text(list(paths), lineSep="\n"),
            piece="struct(_metadata.file_name AS file, _metadata.file_block_start AS start)",
            read_order="monotonically_increasing_id()",
            line="value",
        )
    )
    preceding_lines_expr = (
        "sum(n) OVER (PARTITION BY piece.file ORDER BY piece.start) - n"
    )
    offsets_df = project(
        aggregate(lines_df, ["piece"], n="count(*)", first_read="min(read_order)"),
        "piece",
        shift=f"{preceding_lines_expr} + 1 - first_read",
    )
    return project(
        lookup_join(lines_df, materialize(offsets_df), "piece"),
        file_name="piece.file",
        line_no="read_order + shift",
        line="line",
    )
