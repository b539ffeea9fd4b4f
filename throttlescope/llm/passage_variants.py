"""Match variants of a passage against each other when its earliest occurrence is too dissimilar.

Identical excerpts are deduplicated into one variant. A variant with unmatched words is compared
with a growing set of earlier variants that share a shingle near those words, until the words are
matched or no viable candidate remains. Shingles that occur in roughly the same variants are grouped
into a bucket (the `circle` column), which serves as a single lookup key.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from throttlescope.llm.compact_windows import PassageRule
from throttlescope.llm.passage_checks import (
    coverage_mask,
    first_indices,
    verify_candidates,
)
from throttlescope.llm.passage_tiles import promising_pairs, shingle_repetition_stats
from throttlescope.llm.shingles import Words, sequence_hashes
from throttlescope.llm.tasks import split_batches
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import broadcast_if_small, lookup_join
from throttlescope.runtime import materialize, staged

# The largest bucket that the first pass searches exhaustively, and the growth factor per pass.
# Both are powers of two, as are the rounded sizes of the larger buckets.
_INITIAL_CANDIDATE_LIMIT = 8
_LIMIT_GROWTH_FACTOR = 16

_SAMPLING_BUCKETS = 2**30
_QUERY_COLUMNS = ("variant", "doc_id", "start", "excerpt", "size")
_OPEN_SHINGLE_COLUMNS = ("shingle", "circle", "holders")


@contextmanager
def distinct_variants(regions: DataFrame, found: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate regions by `excerpt`, keeping the occurrences in the earliest document.

    Occurrences in later documents are exact duplicates. They are detected by digest to avoid
    shuffling text. A variant is `settled` if a match in `found` covers it, so it can only act as a
    source. The result is staged for the duration of the context.
    """
    digests = project(
        regions, "doc_id", "start", "end", digest="unhex(sha2(excerpt, 256))"
    )
    occurrences = aggregate(
        digests, ["doc_id", "digest"], places="collect_list(struct(start, end))"
    )
    earliest = aggregate(
        occurrences, ["digest"], earliest="min(struct(doc_id, places))"
    )
    variant_keys = project(
        _with_spans(
            project(earliest, "earliest.doc_id", "inline(earliest.places)"), found
        ),
        "doc_id",
        "start",
        settled="exists(spans, s -> s.start <= start AND s.end >= end) IS TRUE",
    )
    with staged(variant_keys) as variant_keys:
        deduplicated = regions.join(
            broadcast_if_small(variant_keys), ["doc_id", "start"]
        )
        variants = with_columns(
            deduplicated, variant="xxhash64(excerpt, start)", size="length(excerpt)"
        )
        with staged(variants.select(*_QUERY_COLUMNS, "settled")) as variants:
            yield variants


def with_variant_matches(
    found: DataFrame, variants: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find matches among the `distinct_variants` and union them with the matches in `found`."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        shingle_index = stack.enter_context(_index_shingles(variants, rule))
        postings = project(
            shingle_index, "variant", "doc_id", "size", "inline(circles)"
        )
        open_shingles = shingle_index.filter("size(older) > 0").select(
            "variant", *(f"older.{c}" for c in _OPEN_SHINGLE_COLUMNS)
        )
        queries = variants.filter("NOT settled").join(open_shingles, "variant")
        limit = _INITIAL_CANDIDATE_LIMIT
        while not (
            queries := stage(_with_probes(queries, found, limit, rule))
        ).isEmpty():
            with promising_pairs(
                queries, _sample_candidates(postings, limit), variants, rule
            ) as pairs:
                candidates = with_columns(
                    pairs, voted="true", open_ranges="CAST(array() AS array<int>)"
                )
                matches = verify_candidates(candidates, rule)
                found = found.union(materialize(matches.select(*found.columns)))
            limit *= _LIMIT_GROWTH_FACTOR
        return found


def _with_spans(df: DataFrame, found: DataFrame) -> DataFrame:
    spans = aggregate(found, ["doc_id"], spans="collect_set(struct(start, end))")
    return df.join(spans, "doc_id", "left")


@contextmanager
def _index_shingles(variants: DataFrame, rule: PassageRule) -> Iterator[DataFrame]:
    """Index each variant by its shingle buckets (`circles`).

    For unsettled variants, `older` lists the shingles that also occur in an earlier document.
    """
    shingles = _extract_shingles(variants, rule)
    # In a near-duplicate cluster, each shingle is missing from a few different variants, but rarely
    # from those with the min and max hash, so these make a stable bucket key.
    is_rare = f"count(*) <= {_INITIAL_CANDIDATE_LIMIT}"
    rounded_count = "shiftleft(1L, length(bin(count(*) - 1)))"
    min_max_hash = f"xxhash64(min(variant), max(variant), {rounded_count})"
    shingle_stats = aggregate(
        shingles,
        ["shingle"],
        circle=f"if({is_rare}, bit_xor(variant), {min_max_hash})",
        holders=f"if({is_rare}, count(*), {rounded_count})",
        first_id="min(doc_id)",
    )
    with ExitStack() as stack:
        with staged(shingle_stats.filter("holders > 1")) as shared_shingles:
            shingle_index = aggregate(
                lookup_join(shingles, shared_shingles, "shingle", identity="variant"),
                ["variant"],
                circles="collect_set(struct(circle, holders))",
                older=f"""collect_list(struct({', '.join(_OPEN_SHINGLE_COLUMNS)}))
                    FILTER (WHERE doc_id > first_id AND NOT settled)""",
            )
            with_sizes = shingle_index.join(
                variants.select("variant", "doc_id", "size"), "variant"
            )
            shingle_index = stack.enter_context(staged(with_sizes))
        yield shingle_index


def _extract_shingles(variants: DataFrame, rule: PassageRule) -> DataFrame:
    def extract_distinct_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "excerpt"):
            words = Words.of(batch["excerpt"])
            hashes = sequence_hashes(words.hashes, rule.shingle_words).view(np.int64)
            ends = words.bounds[1:] - rule.shingle_words + 1
            sorted_hashes = np.concatenate(
                [np.sort(hashes[a:b]) for a, b in zip(words.bounds, ends)]
            )
            row_indices = np.repeat(np.arange(len(ends)), ends - words.bounds[:-1])
            is_first = np.append(
                True,
                (sorted_hashes[1:] != sorted_hashes[:-1])
                | (row_indices[1:] != row_indices[:-1]),
            )
            keys = batch.select(["variant", "doc_id", "settled"]).take(
                row_indices[is_first]
            )
            yield keys.append_column("shingle", pa.array(sorted_hashes[is_first]))

    schema = "variant bigint, doc_id bigint, settled boolean, shingle bigint"
    return variants.mapInArrow(extract_distinct_shingles, schema)


def _with_probes(
    queries: DataFrame, found: DataFrame, limit: int, rule: PassageRule
) -> DataFrame:
    """Return the variants that could still gain matched words, with their lookup keys (`probes`).

    `shingle` lists a variant's open shingles: those that occur in variants not yet compared with
    it. This pass closes each probed bucket (`circle`) whose size (`holders`) is at most `limit`.
    `sought` contains the positions of the words that a new match could cover.
    """

    def add_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "excerpt"):
            words, row_indices, states = Words.of(batch["excerpt"]), [], []
            row_spans = zip(
                words.bounds, words.bounds[1:], batch["reported"].to_pylist()
            )
            for i, (start, end, matched_spans) in enumerate(row_spans):
                word_spans = np.searchsorted(
                    words.starts[start:end], np.reshape(matched_spans or [], (-1, 2))
                )
                unmatched = ~coverage_mask(*word_spans.T, end - start)
                open_shingles = np.array(
                    [batch[name][i].values.to_numpy() for name in _OPEN_SHINGLE_COLUMNS]
                )
                probes, target_positions = _select_probes(
                    words.hashes[start:end], open_shingles, unmatched, limit, rule
                )
                if probes.size:
                    _, buckets, bucket_sizes = open_shingles
                    still_open = (bucket_sizes > limit) | ~np.isin(buckets, probes)
                    row_indices.append(i)
                    states.append(
                        (
                            *(values[still_open] for values in open_shingles),
                            probes,
                            target_positions,
                        )
                    )
            if row_indices:
                state_columns = [
                    pa.array(column, pa.list_(pa.int64())) for column in zip(*states)
                ]
                columns = [
                    *batch.select(_QUERY_COLUMNS).take(row_indices).columns,
                    *state_columns,
                ]
                yield pa.record_batch(
                    columns,
                    [*_QUERY_COLUMNS, *_OPEN_SHINGLE_COLUMNS, "probes", "sought"],
                )

    overlapping_spans = "filter(spans, s -> s.end > start AND s.start < start + size)"
    relative_spans = (
        f"transform({overlapping_spans}, s -> array(s.start - start, s.end - start))"
    )
    query_spans = _with_spans(
        queries.select("variant", "doc_id", "start", "size"), found
    )
    joined = queries.join(
        project(query_spans, "variant", reported=relative_spans), "variant"
    )
    return joined.select(
        *_QUERY_COLUMNS, *_OPEN_SHINGLE_COLUMNS, "reported"
    ).mapInArrow(
        add_probes,
        """variant bigint, doc_id bigint, start int, excerpt binary, size int,
        shingle array<bigint>, circle array<bigint>, holders array<bigint>,
        probes array<bigint>, sought array<bigint>""",
    )


def _select_probes(
    words: np.ndarray,
    listed: np.ndarray,
    unmatched: np.ndarray,
    limit: int,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to probe in this pass and the unmatched words that a source could cover.

    A source must contain an open shingle on both sides of a word, so probing the rarer side is
    enough. Of the buckets above the limit on that side, the smallest is sampled, and all remain
    open for later passes.
    """
    empty = np.empty(0, np.int64)
    if not unmatched.any() or not listed.size:
        return empty, empty
    shingles = sequence_hashes(words, rule.shingle_words).view(np.int64)
    open_indices = first_indices(shingles, listed[0])
    runs = _runs(np.flatnonzero(open_indices >= 0), rule.reach)
    if not any(unmatched[run[0] : run[-1] + rule.shingle_words].any() for run in runs):
        return empty, empty
    matchable = _matchable_word_mask(words, shingles, open_indices >= 0, rule)
    if not (target_positions := np.flatnonzero(matchable & unmatched)).size:
        return empty, empty
    _, buckets, bucket_sizes = listed[:, open_indices] * (
        (open_indices >= 0) & matchable[: len(shingles)]
    )
    prefix_sums = np.append(0, np.cumsum(bucket_sizes))
    offsets = np.array([[-rule.reach, 1], [1 - rule.shingle_words, rule.reach]])
    left, right = (target_positions + offsets[:, :, None]).clip(0, len(shingles))
    rarer_side = np.where(
        np.diff(prefix_sums[left], axis=0) < np.diff(prefix_sums[right], axis=0),
        left,
        right,
    )
    nearby = np.flatnonzero(
        coverage_mask(*rarer_side, len(shingles)) & (bucket_sizes > 0)
    )
    within_limit = nearby[bucket_sizes[nearby] <= limit]
    over_limit = nearby[bucket_sizes[nearby] > limit]
    smallest_per_run = [
        run[bucket_sizes[run].argmin()] for run in _runs(over_limit, rule.reach)
    ]
    return np.unique(buckets[[*within_limit, *smallest_per_run]]), target_positions


def _runs(places: np.ndarray, distance: int) -> list[np.ndarray]:
    return (
        np.split(places, np.flatnonzero(np.diff(places) >= distance) + 1)
        if places.size
        else []
    )


def _matchable_word_mask(
    words: np.ndarray, shingles: np.ndarray, is_open: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a mask of the words that could match a source not yet compared.

    A match starts and ends at open shingles, and any original text between two of them is shorter
    than half a passage. A source containing all of a span's open shingles gives an upper bound on
    its similarity.
    """
    runs = _runs(np.flatnonzero(is_open), rule.reach)
    runs = [run for run in runs if run[-1] - run[0] + 1 >= rule.min_shingles]
    matchable = np.full(len(words), bool(runs))
    for prefix_sums, tolerance in (
        _similarity_prefix_sums(words, shingles, is_open, rule) if runs else ()
    ):
        spans = []
        for run in runs:
            suffix_max = np.maximum.accumulate(prefix_sums[run + 1][::-1])
            last = (
                len(run)
                - 1
                - np.searchsorted(suffix_max, prefix_sums[run] - tolerance[run])
            )
            is_valid = (last >= 0) & (run[last] - run + 1 >= rule.min_shingles)
            spans.append((run[is_valid], run[last[is_valid]] + rule.shingle_words))
        matchable &= coverage_mask(*np.hstack(spans), len(words))
    return matchable


def _similarity_prefix_sums(
    words: np.ndarray, shingles: np.ndarray, is_open: np.ndarray, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield prefix sums and tolerances for pruning spans that cannot reach `min_similarity`.

    Over a matchable span, the sum decreases by at most the tolerance at the span's start. The sums
    are upper bounds on `intersection - min_similarity * union`. The second bound is tighter: where
    the last two words of an open shingle only ever start a closed one, the source must continue
    with a different shingle, which enlarges the union. Its extra tolerance accounts for the end of
    the source's span.
    """
    is_first, is_new, carryover = shingle_repetition_stats(shingles, rule)
    gains = np.where(
        is_open, (1.0 - rule.min_similarity) * is_new, -rule.min_similarity * is_first
    )
    tolerance = (1 - rule.min_similarity) * carryover + 1e-6
    yield np.append(0, np.cumsum(gains)), tolerance
    if (step := rule.shingle_words - 2) > 0:
        bigrams = sequence_hashes(words, 2)
        _, bigram_ids, counts = np.unique(
            bigrams, return_inverse=True, return_counts=True
        )
        is_unique = counts[bigram_ids[step : len(shingles)]] == 1
        gains[:-step] -= rule.min_similarity * (
            is_open[:-step] & ~is_open[step:] & is_unique
        )
        yield np.append(0, np.cumsum(gains)), tolerance + step * rule.min_similarity


def _sample_candidates(postings: DataFrame, limit: int) -> DataFrame:
    """Select every variant from buckets within `limit`, and a hash sample from larger buckets.

    A variant has the same sampling hash in all its buckets, so probes mostly find the same sources.
    """
    is_sampled = f"pmod(variant, {_SAMPLING_BUCKETS}) / {_SAMPLING_BUCKETS} * holders < {limit} / 4"
    return postings.filter(f"holders <= {limit} OR {is_sampled}").drop("holders")
