"""Diffs between lookup table snapshots, and their impact on the results."""

from pyspark.sql import DataFrame

from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import dimension_join

# A snapshot of the ISP lookup tables: (`asn_map`, `isp_names`).
IspSnapshot = tuple[DataFrame, DataFrame]

_RANGE_COLUMNS = ["begin_ip_num", "end_ip_num"]


def diff_country_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each IP range in either snapshot as added, removed, changed or same."""

    def prepare_snapshot(ranges: DataFrame, alias: str) -> DataFrame:
        attributes = {alias: "struct(begin_ip, end_ip, country_code, country_name)"}
        return project(
            ranges.dropna(subset=_RANGE_COLUMNS).distinct(),
            *_RANGE_COLUMNS,
            **attributes,
        )

    return project(
        prepare_snapshot(old, "old").join(
            prepare_snapshot(new, "new"), _RANGE_COLUMNS, "full"
        ),
        *_RANGE_COLUMNS,
        change="""CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN old <=> new THEN 'same'
            ELSE 'changed' END""",
        old_country_code="old.country_code",
        new_country_code="new.country_code",
    )


def diff_isp_maps(old: IspSnapshot, new: IspSnapshot) -> DataFrame:
    """Classify each ASN in either snapshot as added, removed, moved, renamed or same."""

    def prepare_snapshot(snapshot: IspSnapshot, prefix: str) -> DataFrame:
        asn_map, isp_names = snapshot
        aliases = {f"{prefix}_isp_id": "isp_id", f"{prefix}_isp_name": "isp_name"}
        return project(
            asn_map.join(isp_names, "isp_id", "left"), "as_number", **aliases
        )

    return project(
        prepare_snapshot(old, "old").join(
            prepare_snapshot(new, "new"), "as_number", "full"
        ),
        "as_number",
        change="""CASE
            WHEN old_isp_id IS NULL THEN 'added'
            WHEN new_isp_id IS NULL THEN 'removed'
            WHEN old_isp_id != new_isp_id THEN 'moved'
            WHEN old_isp_name <=> new_isp_name THEN 'same'
            ELSE 'renamed' END""",
        **{
            name: name
            for name in ("old_isp_id", "new_isp_id", "old_isp_name", "new_isp_name")
        },
    )


def compute_remap_impact(
    address_rates: DataFrame, old: IspSnapshot, new: IspSnapshot
) -> DataFrame:
    """Compute ISP results under both snapshots from one `compute_allocated_address_rates` pass."""

    def prepare_snapshot(snapshot: IspSnapshot, is_new: bool) -> DataFrame:
        asn_map, isp_names = snapshot
        return with_columns(
            asn_map.join(isp_names, "isp_id", "left_semi"), is_new=is_new
        )

    snapshots = prepare_snapshot(old, is_new=False).unionByName(
        prepare_snapshot(new, is_new=True)
    )
    joined = dimension_join(address_rates, snapshots, "as_number")
    return aggregate(
        joined.withColumnRenamed("country_code_as", "country_code"),
        ["isp_id", "country_code"],
        old_ips="count_if(NOT is_new)",
        new_ips="count_if(is_new)",
        old_tests="sum(if(is_new, 0, number_tests))",
        new_tests="sum(if(is_new, number_tests, 0))",
        old_rate="avg(up_or_down_shape_rate) FILTER (WHERE NOT is_new)",
        new_rate="avg(up_or_down_shape_rate) FILTER (WHERE is_new)",
    )
