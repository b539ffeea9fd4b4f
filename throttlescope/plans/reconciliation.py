"""Audit ingestion by reconciling source archives against the store."""

import hashlib

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import text
from throttlescope.operators.frames import aggregate, project
from throttlescope.operators.joins import lookup_join
from throttlescope.plans.warehouse import ARCHIVE_LEDGER, HISTORY, QUARANTINE
from throttlescope.runtime import materialize
from throttlescope.sources.archives import compute_archive_digests
from throttlescope.sources.store import Store

_EMPTY_DIGEST = hashlib.sha256().hexdigest()


def reconcile_archives(store: Store, archives: DataFrame) -> DataFrame:
    """Report the ingestion state of each archive in the listing or the store (read-only).

    `state` is the first match of: unlisted, finished_before (processed before the store was set
    up), missing (no content), pending, corrupt_archive or ingested. `n_tests` and `n_rejected`
    count the archive's stored tests and quarantined logs. For duplicates, `copy_of` is the
    smallest path with the same non-empty content.
    """
    audit_records = _mark_duplicate_archives(
        materialize(compute_archive_digests(archives))
    )
    rejects = store.read(QUARANTINE).filter("source_kind != 'line'")
    for source_df in (
        project(
            store.read(ARCHIVE_LEDGER),
            "archive_path",
            kind="if(imported, 'before', 'done')",
        ),
        project(store.read(HISTORY), "archive_path", kind="'test'").dropna(),
        project(rejects, archive_path="origin", kind="source_kind"),
    ):
        counts = aggregate(source_df, ["archive_path", "kind"], n="count(*)")
        audit_records = audit_records.unionByName(counts, allowMissingColumns=True)
    in_ledger = "any(kind IN ('before', 'done'))"
    return aggregate(
        audit_records,
        ["archive_path"],
        state=f"""CASE
            WHEN NOT any(kind IN ('listed', 'missing')) THEN 'unlisted'
            WHEN any(kind = 'before') THEN 'finished_before'
            WHEN any(kind = 'missing') THEN 'missing'
            WHEN NOT {in_ledger} THEN 'pending'
            WHEN any(kind = 'archive') THEN 'corrupt_archive'
            ELSE 'ingested' END""",
        in_ledger=in_ledger,
        n_tests="sum(if(kind = 'test', n, 0))",
        n_rejected="sum(if(kind = 'log', n, 0))",
        copy_of="min(copy_of)",
    )


def _mark_duplicate_archives(digests: DataFrame) -> DataFrame:
    non_empty = digests.filter(f"digest != {text(_EMPTY_DIGEST)}")
    digest_counts = aggregate(
        non_empty, ["digest"], original="min(archive_path)", copies="count(*)"
    )
    duplicates = materialize(digest_counts.filter("copies > 1"))
    return project(
        lookup_join(digests, duplicates, "digest", "left", identity="archive_path"),
        "archive_path",
        kind="nvl2(digest, 'listed', 'missing')",
        copy_of="nullif(original, archive_path)",
    )
