"""Rule-based quality filtering using text metrics and per-host boilerplate detection.

Navigation, footers and notices appear as lines shared by many documents on the same host. These
lines are removed, and documents with too little remaining content are rejected. Everything runs in
Spark SQL, and only hashes are shuffled unless the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throttlescope.llm.corpus import let, select_texts
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for `apply_quality_rules`.

    A text fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in duplicate n-grams of `repeat_window` words.

    A line is boilerplate if it occurs in more than `max_documents` of a host's documents, or in
    more than `max_host_share` of them and at least `min_documents`. A document is rejected if less
    than `min_remaining_share` of its letters remain after boilerplate removal.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_documents: int = 25
    max_host_share: float = 0.1
    min_documents: int = 5
    min_remaining_share: float = 0.3


def apply_quality_rules(
    documents: DataFrame, host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Return quality metrics and a `kept` flag per row; `host` is a SQL expression over the row.

    - `n_words`, `word_chars`: counts of words (split on ASCII whitespace) and their code points.
    - `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`: base checks on the text alone.
    - `n_removed_lines`, `remaining_share`, `clean_text`: the results of boilerplate removal.
    - `kept`: the text passes the base checks and has enough content after boilerplate removal.

    Lines are compared by their lowercased letters; lines without letters are never removed.
    Identical texts count as one document, so copies and duplicate rows do not inflate line
    frequencies. Rows with a null host are grouped as one host, and rows with a null id are evaluated
    normally. Null text is treated as empty and long text is not truncated. Extra columns are
    ignored, and empty input returns no rows.
    """
    df = with_columns(
        select_texts(documents, host_hash=f"xxhash64({host})"),
        content="xxhash64(host_hash, text)",
    )
    lines = materialize(_hash_lines(df))
    removals = _find_lines_to_remove(
        lines, materialize(_find_boilerplate(lines, limits))
    )
    metrics = _compute_text_metrics(df, limits)
    join_condition = F.expr("doc_id <=> removal_id AND content = removal_content")
    remaining_lines = (
        r"filter(split(text, '\n'), (line, n) -> NOT array_contains(removed, n))"
    )
    return project(
        metrics.join(removals, join_condition, "left"),
        *metrics.drop("content", "text").columns,
        n_removed_lines="CAST(coalesce(array_size(removed), 0) AS bigint)",
        remaining_share="1 - coalesce(removed_share, 0)",
        kept=f"NOT base_failed AND remaining_share >= {limits.min_remaining_share}",
        clean_text=rf"if(removed IS NULL, text, array_join({remaining_lines}, '\n'))",
    )


def _compute_text_metrics(df: DataFrame, limits: QualityLimits) -> DataFrame:
    tokenized = with_columns(
        df,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(limits.repeat_window),
    }
    return project(
        tokenized,
        "doc_id",
        "content",
        "text",
        **{name: f"CAST({expr} AS bigint)" for name, expr in count_exprs.items()},
        base_failed=f"""n_words < {limits.min_words}
            OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words""",
    )


def _count_repeated_words(ngram_size: int) -> str:
    """Build SQL counting the `words` in duplicate n-grams. A cheap hash check skips most texts."""
    starts = f"sequence(1, size(words) - {ngram_size - 1})"
    ngram = f"slice(words, start, {ngram_size})"
    distinct_hash_count = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({ngram}))))"
    )
    sorted_ngrams = f"""sort_array(transform({starts},
        start -> named_struct('phrase', concat_ws(' ', {ngram}), 'start', start)))"""
    duplicate_ngrams = """filter(windows,
        (one, n) -> one.phrase IN (get(windows, n - 1).phrase, get(windows, n + 1).phrase))"""
    duplicate_starts = let(
        "windows", sorted_ngrams, f"sort_array({duplicate_ngrams}.start)"
    )
    covered_word_count = f"""aggregate(
        transform(repeats, (start, n) -> least({ngram_size}, get(repeats, n + 1) - start)),
        0, (total, fresh) -> total + fresh)"""
    return f"""CASE WHEN size(words) <= {ngram_size} THEN 0
        WHEN {distinct_hash_count} = size(words) - {ngram_size - 1} THEN 0
        ELSE {let("repeats", duplicate_starts, covered_word_count)} END"""


def _hash_lines(df: DataFrame) -> DataFrame:
    """Return one row per line that contains letters, with a `line_hash` of the host and line."""
    normalized = with_columns(
        df, letters=r"regexp_replace(lower(text), r'[^\p{L}\p{M}\n]+', '')"
    )
    lines = project(
        with_columns(normalized, text_letters=r"length(replace(letters, '\n'))"),
        "doc_id",
        "content",
        "host_hash",
        "text_letters",
        r"posexplode(split(letters, '\n')) AS (line_no, line)",
    ).filter("line != ''")
    hashed = with_columns(
        lines, line_hash="xxhash64(host_hash, line)", line_letters="length(line)"
    )
    return hashed.drop("line")


def _find_boilerplate(lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the `line_hash` of each line whose document frequency exceeds a threshold.

    Distinct counts partition by `content`, which avoids skew on very common lines.
    """
    line_counts = aggregate(
        lines, ["host_hash", "line_hash"], holders="count(DISTINCT content)"
    )
    min_count = min(limits.min_documents, limits.max_documents + 1)
    host_counts = aggregate(
        lines, ["host_hash"], host_documents="count(DISTINCT content)"
    )
    frequent_lines = lookup_join(
        materialize(line_counts.filter(f"holders >= {min_count}")),
        materialize(host_counts.filter(f"host_documents >= {min_count}")),
        "host_hash",
        identity="line_hash",
    )
    threshold = (
        f"least({limits.max_documents}, {limits.max_host_share} * host_documents)"
    )
    return frequent_lines.filter(f"holders > {threshold}").select("line_hash")


def _find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    matched_lines = lookup_join(
        lines, boilerplate, "line_hash", "left_semi", identity="doc_id"
    )
    lines_by_doc = aggregate(
        matched_lines,
        ["doc_id", "content", "text_letters"],
        found="collect_set(struct(line_no, line_letters))",
    )
    return project(
        lines_by_doc,
        removal_id="doc_id",
        removal_content="content",
        removed="found.line_no",
        removed_share="aggregate(found.line_letters, 0L, (total, n) -> total + n) / text_letters",
    )
