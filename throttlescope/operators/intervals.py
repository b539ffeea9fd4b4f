"""Range joins of numeric IP addresses against ranges that may nest and overlap.

A join on BETWEEN alone compares every address with every range. This module uses a hash join on
two levels of address buckets instead. The part of a range made up of whole 256-address blocks is
assigned to coarse buckets of 256 blocks, and its unaligned ends to fine buckets of 256 addresses.

Within each bucket, the ranges are resolved into at most 256 disjoint segments, regardless of how
many ranges overlap it. An address matches at most one segment per level, so the join never fans
out and needs no shuffle to deduplicate matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throttlescope.functions.addresses import MAX_UINT32
from throttlescope.functions.syntax import explode_records
from throttlescope.operators.frames import with_columns, project
from throttlescope.operators.joins import dimension_join

_BLOCK_SIZE = 256
_BUCKET_SIZES = {"fine": _BLOCK_SIZE, "coarse": _BLOCK_SIZE**2}

# Output schema of `build_disjoint_segments`, excluding the payload columns.
SEGMENT_SCHEMA = {
    "bucket": "bigint",
    "first": "bigint",
    "last": "bigint",
    "rank": "struct<width: bigint, begin_ip_num: bigint>",
}


def range_lookup(
    rows: DataFrame, ranges: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Add `payload_columns` from the range containing each row's `ip_num`, or nulls if unmatched.

    Ranges span `begin_ip_num` to `end_ip_num`, inclusive. Overlaps resolve to the narrowest range,
    then the lowest start. `ranges` may also be the precomputed output of `build_disjoint_segments`.
    """
    segments = (
        ranges
        if "bucket" in ranges.columns
        else build_disjoint_segments(ranges, payload_columns)
    )
    joined = rows
    for level, bucket_size in _BUCKET_SIZES.items():
        aliases = {
            f"{level}_{name}": name
            for name in ("first", "last", "rank", *payload_columns)
        }
        joined = dimension_join(
            with_columns(
                joined,
                bucket=_bucket_key_expr(f"ip_num div {bucket_size}", bucket_size),
            ),
            project(
                segments.filter(f"bucket % 2 = {_bucket_key_expr('0', bucket_size)}"),
                "bucket",
                **aliases,
            ),
            "bucket",
            how="left",
            residual=f"ip_num >= {level}_first AND ip_num <= {level}_last",
        ).drop("bucket")
    prefer_fine = "coarse_rank IS NULL OR fine_rank < coarse_rank"
    payload_exprs = {
        name: f"if({prefer_fine}, fine_{name}, coarse_{name})"
        for name in payload_columns
    }
    return project(joined, *rows.columns, **payload_exprs)


def build_disjoint_segments(
    ranges: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Split each bucket at its range boundaries and assign each segment its best-ranked range.

    The result has at most six rows per range, plus one for each of the 65,536 coarse buckets.
    """
    subranges = with_columns(
        _split_ranges_into_buckets(ranges, payload_columns),
        cuts="""sort_array(array_union(
            collect_set(piece_first) OVER (PARTITION BY bucket),
            collect_set(piece_last + 1) OVER (PARTITION BY bucket)))""",
    )
    start_index = "array_position(cuts, piece_first)"
    end_index = "array_position(cuts, piece_last + 1)"
    candidates = project(
        with_columns(
            subranges, segment=f"explode(sequence({start_index}, {end_index} - 1))"
        ),
        "bucket",
        "rank",
        *payload_columns,
        first="element_at(cuts, int(segment))",
        last="element_at(cuts, int(segment) + 1) - 1",
    )
    row_number_expr = "row_number() OVER (PARTITION BY bucket, first ORDER BY rank)"
    return (
        with_columns(candidates, choice=row_number_expr)
        .filter("choice = 1")
        .drop("choice")
    )


def _split_ranges_into_buckets(
    ranges: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Split each range into one subrange per bucket. On overlap, the lowest `rank` has priority."""
    valid_ranges = with_columns(
        ranges.filter("begin_ip_num <= end_ip_num"),
        width=f"coalesce(try_subtract(end_ip_num, begin_ip_num), {2**63 - 1})",
        rank="struct(width, begin_ip_num)",
        low=f"least(greatest(begin_ip_num, 0), {MAX_UINT32 + 1})",
        high=f"least(greatest(end_ip_num, -1), {MAX_UINT32})",
        blocks_from=f"low + pmod(-low, {_BLOCK_SIZE})",
        blocks_until=f"high + 1 - pmod(high + 1, {_BLOCK_SIZE})",
        tail_from="greatest(blocks_from, blocks_until)",
    )
    fine_size, coarse_size = _BUCKET_SIZES.values()
    parts_expr = explode_records(
        [
            {
                "size": fine_size,
                "part_first": "low",
                "part_last": "least(high, blocks_from - 1)",
            },
            {
                "size": coarse_size,
                "part_first": "blocks_from",
                "part_last": "blocks_until - 1",
            },
            {"size": fine_size, "part_first": "tail_from", "part_last": "high"},
        ]
    )
    parts = project(valid_ranges, "rank", *payload_columns, parts_expr).filter(
        "part_first <= part_last"
    )
    return project(
        with_columns(
            parts, number="explode(sequence(part_first div size, part_last div size))"
        ),
        "rank",
        *payload_columns,
        bucket=_bucket_key_expr("number", "size"),
        piece_first="greatest(part_first, number * size)",
        piece_last="least(part_last, (number + 1) * size - 1)",
    )


def _bucket_key_expr(bucket_index: str, bucket_size: int | str) -> str:
    """Return SQL for a join key unique across levels: odd for fine buckets, even for coarse."""
    return f"2 * ({bucket_index}) + int({bucket_size} = {_BLOCK_SIZE})"
