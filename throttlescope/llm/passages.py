"""Find and remove exact and near-duplicate passages across documents.

1. Reduce each text to its compact windows under a few hash functions.
2. Pair each window with the earliest window that has the same signature. A passage in a million
   documents therefore produces a million pairs rather than a quadratic number.
3. The earliest window may share only one shingle with later ones, so also pair two overlapping
   windows that have different sources with the earliest text that contains both.
4. Merge the overlapping windows of two documents into a candidate with an interval join, and check
   whether enough hash functions agree on some passage in it.
5. Extract text for the candidates only, and verify them by exact Jaccard similarity.
6. Match passages not covered by their source among the later windows, using whole-passage hashes.
7. If other documents share a min-hash, search them for words that are still unmatched, until one
   passes verification or none remains.

Step 6 guarantees full recall for exact duplicates: each of their words is reported in every
document except the first that contains them. Near-duplicates are found with the usual min-hash
probability, which at the default settings is 97% for the shortest and least similar ones. Step 3
preserves this recall when every shingle occurs in some earlier text, as in a large corpus. Step 7
preserves it when an earlier text contains much of the passage but is below the similarity threshold.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from throttlescope.llm.compact_windows import PassageRule, compact_windows
from throttlescope.llm.corpus import (
    DistinctTexts,
    let,
    select_texts,
    unique_column_name,
    apply_to_rows_with_id,
    with_edited_text,
)
from throttlescope.llm.passage_checks import verify_candidates
from throttlescope.llm.passage_variants import distinct_variants, with_variant_matches
from throttlescope.llm.window_overlaps import find_overlapping_windows
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import (
    broadcast_if_small,
    sample_for_hot_keys,
    lookup_join,
    estimate_salt_counts,
)
from throttlescope.runtime import (
    prefer_hash_joins,
    materialize,
    eager_shuffle_cleanup,
    staged,
)

_PAIR_KEY = ("doc_id", "source_id")
_MATCH_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "similarity",
)
_WINDOW_COLUMNS = ("doc_id", "function", "start", "slack", "end", "members")
_SOURCE_COLUMNS = ("source_id", "source_start", "source_end")
_DENSE_REGION_COLUMNS = ("crowded_start", "crowded_end")
_ROLE_AGGS = {
    f"is_{role}": f"any(role = '{role}')" for role in ("own", "source", "region")
}
_EXTENT_AGGS = {
    "start": "min(start)",
    "end": "max(end)",
    "source_start": "min(source_start)",
    "source_end": "max(source_end)",
}

# Aggregates per signature, and the expressions that each row derives from them.
_GROUP_AGGS = {
    "earliest": "min(struct(doc_id, start, length))",
    "last_id": "max(doc_id)",
    "members": "count(*)",
}
_IS_SHARED = "last_id > earliest.doc_id"
_EARLIEST_SOURCE_EXPRS = {
    "source_id": "earliest.doc_id",
    "source_start": "earliest.start",
    "source_end": "earliest.start + earliest.length",
}

# Sentinel hash function id for a joint window, which combines the windows of two functions.
_JOINT_FUNCTION_ID = -1


def repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per passage of `doc_id` that duplicates a passage in an earlier document.

    `start` and `end` (exclusive) are UTF-8 byte offsets into the text, and `source_start` and
    `source_end` are the offsets into the text of `source_id`. `similarity` is the exact Jaccard
    similarity of the two passages. Passages in a document may overlap but are never nested.

    Matching ignores ASCII case and the type of whitespace. Repeats within a document are not
    reported, and so neither are duplicate rows. Documents are ordered by id, then by text: each
    distinct text of an id is a separate document with its own offsets, and may be the source of the
    next. Rows with a null id are skipped.

    Null text is treated as empty and long text is not truncated. Extra columns are ignored, and
    empty input returns no rows.
    """
    distinct_texts = DistinctTexts(documents.select("doc_id", "text"))
    return distinct_texts.with_ids(
        _find_repeated_passages(distinct_texts.numbered(), rule), *_PAIR_KEY
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the `repeated_passages` and drop documents that have no words left as a result.

    All other rows are unchanged, including those that were already blank or have a null id. Extra
    columns are preserved, except that `n_chars` is updated to match the text.
    """
    key_col, spans_col, number_col = (
        unique_column_name(documents, name) for name in ("owner_id", "spans", "number")
    )
    distinct_texts = DistinctTexts(documents.select("doc_id", "text"))
    matches = _find_repeated_passages(distinct_texts.numbered(), rule)
    removals = aggregate(
        matches, ["doc_id"], spans="sort_array(collect_list(struct(start, end)))"
    )
    removals = broadcast_if_small(materialize(removals.toDF(key_col, spans_col)))
    remaining_segments = f"""zip_with(array_prepend({spans_col}.end, 0), {spans_col}.start, (kept_from, kept_to) ->
        string(substr(utf8, int(kept_from) + 1, int(nvl(kept_to, length(utf8)) - kept_from))))"""
    remaining_text = let(
        "utf8", "binary(text)", f"array_join({remaining_segments}, '')"
    )

    def remove_spans(df: DataFrame) -> DataFrame:
        joined = distinct_texts.with_number(df, number_col).join(
            removals, col(number_col) == removals[key_col], "left"
        )
        edited = with_edited_text(
            joined, F.expr(f"if({spans_col} IS NULL, NULL, {remaining_text})")
        )
        return edited.filter(rf"{spans_col} IS NULL OR text RLIKE r'\S'").drop(
            key_col, spans_col, number_col
        )

    return apply_to_rows_with_id(documents, remove_spans)


def _find_repeated_passages(documents: DataFrame, rule: PassageRule) -> DataFrame:
    """Find repeated passages in documents with unique ids."""
    encoded = project(select_texts(documents), "doc_id", text="CAST(text AS binary)")
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark), prefer_hash_joins(spark), ExitStack() as stack:
        with (
            _pair_windows(encoded, rule) as window_pairs,
            staged(find_overlapping_windows(window_pairs, rule)) as shared_windows,
        ):
            candidates = materialize(
                _merge_overlapping_windows(_with_joint_windows(shared_windows), rule)
            )
        regions = materialize(_find_dense_regions(candidates))
        with staged(_extract_excerpts(candidates, regions, encoded)) as excerpts:
            results = verify_candidates(_with_excerpts(candidates, excerpts), rule)
            with staged(results) as staged_results:
                verified = staged_results.filter("similarity > 0").select(
                    *_MATCH_COLUMNS
                )
                exact_matches = _match_identical_passages(
                    staged_results.filter("similarity = 0")
                )
                matches = materialize(verified.unionByName(exact_matches))
            variants = stack.enter_context(
                distinct_variants(excerpts.filter("is_region"), matches)
            )
        return materialize(
            _drop_nested_matches(with_variant_matches(matches, variants, rule))
        )


@contextmanager
def _pair_windows(encoded: DataFrame, rule: PassageRule) -> Iterator[DataFrame]:
    """Pair windows as `_with_earliest_source` does, shuffling once and staging only shared windows.

    Skewed signatures are salted across several tasks and paired afterwards.
    """
    windows = compact_windows(encoded, rule)
    salt_counts = estimate_salt_counts(
        compact_windows(sample_for_hot_keys(encoded), rule), "signature"
    )
    salted = windows.withColumn(
        "salt", when(salt_counts > 1, pmod(xxhash64("doc_id"), salt_counts))
    )
    group_exprs = {
        name: f"{expr} OVER (PARTITION BY signature, salt)"
        for name, expr in _GROUP_AGGS.items()
    }
    shared_windows = with_columns(salted, **group_exprs).filter(
        f"salt IS NOT NULL OR {_IS_SHARED}"
    )
    with staged(
        project(shared_windows, *salted.columns, "members", **_EARLIEST_SOURCE_EXPRS)
    ) as shared_windows:
        unsalted_pairs = with_columns(
            shared_windows.filter("salt IS NULL").drop("salt"), end="start + length"
        )
        hot_key_windows = shared_windows.filter("salt IS NOT NULL").select(
            *windows.columns
        )
        yield unsalted_pairs.unionByName(_with_earliest_source(hot_key_windows))


def _with_earliest_source(df: DataFrame) -> DataFrame:
    """Pair each row with the earliest row of its `signature`, if multiple documents share it."""
    groups = aggregate(df, ["signature"], **_GROUP_AGGS)
    sources = project(
        groups.filter(_IS_SHARED), "signature", "members", **_EARLIEST_SOURCE_EXPRS
    )
    paired = lookup_join(df, materialize(sources), "signature", identity="doc_id")
    return with_columns(paired, end="start + length")


def _with_joint_windows(shared_windows: DataFrame) -> DataFrame:
    """Return all single and joint windows that have an earlier source."""
    joint = _with_earliest_source(
        project(shared_windows, "doc_id", "inline(joints)")
    ).filter("doc_id != source_id")
    joint = with_columns(
        joint,
        function=f"{_JOINT_FUNCTION_ID}Y",
        slack=0,
        crowded_start="start",
        crowded_end="end",
    )
    single = shared_windows.filter("doc_id != source_id OR start != source_start")
    return single.drop("joints").unionByName(
        joint.select(*_WINDOW_COLUMNS, *_SOURCE_COLUMNS, *_DENSE_REGION_COLUMNS)
    )


def _merge_overlapping_windows(pairs: DataFrame, rule: PassageRule) -> DataFrame:
    """Merge windows that overlap in both documents into candidates.

    The start ranges of one hash function's windows never overlap, so a candidate is `voted` if some
    start offset falls in `min_votes` windows, or if it has a joint window. The first function's
    windows are checked for exact duplicates regardless of the vote. `open_ranges` contains, as
    alternating lower and upper bounds, the start ranges of those that also match windows other than
    the source.
    """
    window_spec = "PARTITION BY doc_id, source_id ORDER BY start, function"
    is_new_run = f"""start > max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        OR source_start > lag(source_end) OVER ({window_spec})
        OR source_end < lag(source_start) OVER ({window_spec})"""
    run_id = f"count_if(apart) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    runs = aggregate(
        with_columns(with_columns(pairs, apart=is_new_run), run=run_id),
        [*_PAIR_KEY, "run"],
        first_function="min(function)",
        firsts="sort_array(collect_list(start))",
        lasts="sort_array(collect_list(start + slack))",
        open_ranges="""flatten(sort_array(collect_set(array(start, start + slack + 1))
            FILTER (WHERE function = 0 AND members > 2)))""",
        crowded_start="min(crowded_start)",
        crowded_end="max(crowded_end)",
        **_EXTENT_AGGS,
    )
    overlap_flags = (
        f"transform(lasts, (last, n) -> get(firsts, n + {rule.min_votes - 1}) <= last)"
    )
    has_enough_votes = f"first_function = {_JOINT_FUNCTION_ID} OR array_contains({overlap_flags}, true) IS TRUE"
    candidates = with_columns(
        runs, voted=f"doc_id != source_id AND ({has_enough_votes})"
    )
    eligible = candidates.filter(
        "voted OR first_function = 0 OR crowded_start IS NOT NULL"
    )
    return eligible.select(
        *_PAIR_KEY, *_EXTENT_AGGS, *_DENSE_REGION_COLUMNS, "open_ranges", "voted"
    )


def _find_dense_regions(candidates: DataFrame) -> DataFrame:
    """Return the regions of overlapping candidates where more than two windows share min-hashes."""
    unpivot_expr = """stack(2, doc_id, least(start, crowded_start), greatest(end, crowded_end),
        source_id, source_start, source_end) AS (doc_id, start, end)"""
    unpivoted = project(candidates, unpivot_expr, crowded="crowded_start IS NOT NULL")
    spans = aggregate(
        unpivoted, ["doc_id", "start"], end="max(end)", crowded="any(crowded)"
    )
    window_spec = "PARTITION BY doc_id ORDER BY start"
    is_new_run = f"start > max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    runs = with_columns(
        with_columns(spans, apart=is_new_run),
        run=f"count_if(apart) OVER ({window_spec})",
    )
    merged = aggregate(
        runs,
        ["doc_id", "run"],
        start="min(start)",
        end="max(end)",
        crowded="any(crowded)",
    )
    return merged.filter("crowded").select("doc_id", "start", "end")


def _extract_excerpts(
    candidates: DataFrame, regions: DataFrame, encoded: DataFrame
) -> DataFrame:
    """Extract one `excerpt` per distinct candidate or region span, keyed by `place`.

    Role flags let each consumer shuffle only the excerpts that it needs.
    """
    unpivot_expr = "stack(2, doc_id, start, end, 'own', source_id, source_start, source_end, 'source')"
    candidate_spans = candidates.selectExpr(
        f"{unpivot_expr} AS (doc_id, start, end, role)"
    )
    all_spans = candidate_spans.union(with_columns(regions, role="'region'"))
    distinct_spans = aggregate(all_spans, ["doc_id", "start", "end"], **_ROLE_AGGS)
    collect_expr = f"collect_list(struct(start, end, {', '.join(_ROLE_AGGS)}))"
    spans_by_doc = aggregate(distinct_spans, ["doc_id"], wanted=collect_expr)
    return with_columns(
        encoded.join(spans_by_doc, "doc_id").selectExpr(
            "doc_id", "text", "inline(wanted)"
        ),
        place=_location_key("doc_id", "start", "end"),
        excerpt="substr(text, start + 1, end - start)",
    ).drop("text")


def _with_excerpts(candidates: DataFrame, excerpts: DataFrame) -> DataFrame:
    keyed = with_columns(
        candidates, place=_location_key("source_id", "source_start", "source_end")
    )
    source_excerpts = project(
        excerpts.filter("is_source"), "place", source_excerpt="excerpt"
    )
    target_excerpts = excerpts.filter("is_own").select("place", "excerpt")
    with_source = lookup_join(keyed, source_excerpts, "place", identity="doc_id").drop(
        "place"
    )
    return with_columns(
        with_source, place=_location_key("doc_id", "start", "end")
    ).join(target_excerpts, "place")


def _location_key(*columns: str) -> str:
    return f"concat_ws(' ', {', '.join(columns)})"


def _match_identical_passages(unmatched: DataFrame) -> DataFrame:
    """Pair identical passages with their first occurrence and merge overlaps on the same diagonal."""
    passages = project(unmatched, "signature", "doc_id", "start", length="end - start")
    pairs = _with_earliest_source(passages).filter("doc_id != source_id")
    over_clause = "OVER (PARTITION BY doc_id, source_id, diagonal ORDER BY start)"
    with_diagonal = with_columns(pairs, diagonal="start - source_start")
    flagged = with_columns(with_diagonal, apart=f"start >= lag(end) {over_clause}")
    runs = with_columns(flagged, run=f"count_if(apart) {over_clause}")
    merged = aggregate(runs, [*_PAIR_KEY, "diagonal", "run"], **_EXTENT_AGGS)
    return with_columns(merged, similarity="1D").select(*_MATCH_COLUMNS)


def _drop_nested_matches(matches: DataFrame) -> DataFrame:
    max_previous_end = """max(end) OVER (
        PARTITION BY doc_id ORDER BY start, end DESC, similarity DESC, source_id, source_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        with_columns(matches, reached=max_previous_end)
        .filter("end > nvl(reached, 0)")
        .drop("reached")
    )
