"""Detect license notices using diagonal voting, implemented entirely in Spark SQL.

Each word trigram in a document is hashed and joined against a positional index of the templates.
Each hit votes for a diagonal: its document position minus its template position. An exact copy of a
template puts all its votes on one diagonal, while an inserted or deleted word shifts later votes to
an adjacent one. Nearby diagonals are merged into a candidate span, which is then verified word by
word. Documents are scanned once, and only the hits are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from throttlescope.functions.syntax import number, text
from throttlescope.llm.corpus import select_texts
from throttlescope.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from throttlescope.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    project,
)

NGRAM_WORDS = 3

# Limit the total template size because the template index is broadcast.
MAX_TEMPLATE_CHARS = 4 * 2**20

# Maximum number of consecutive words that may be inserted into or deleted from a notice.
_MAX_SHIFT = 8

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ("doc_id", "content", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "is_base", "min_score", "template_words")


def license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *NOTICES),
) -> DataFrame:
    """Return one row per match: `doc_id`, `label`, 0-based `first_word` and `last_word`, `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The score
    is the number of words matched in order, divided by the length of the template or the span,
    whichever is longer. Duplicate rows are counted once.
    """
    matches_df = _find_candidate_spans(documents, (), templates).filter("verified")
    return matches_df.select("doc_id", "label", "first_word", "last_word", "score")


def scan_licenses(
    documents: DataFrame,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
) -> DataFrame:
    """Aggregate license matches (see `license_spans`) into one summary row per document.

    `n_base` counts the matches of `base_phrases`, `first_word` and `last_word` are their first and
    last start positions (null if there are none), and `base_labels` lists their sorted labels.
    `labels` also includes matches of `notices`, and `score` is the highest match score, or 0. Rows
    are deduplicated on ID and text, and rows with a null ID are scanned like any other.

    Null text is treated as empty, and long text is never truncated. Extra columns are ignored, and
    empty input produces no rows.
    """
    base_filter = "FILTER (WHERE verified AND is_base)"
    return aggregate(
        _find_candidate_spans(documents, base_phrases, notices),
        _DOCUMENT_COLUMNS,
        n_base=f"count(*) {base_filter}",
        first_word=f"min(first_word) {base_filter}",
        last_word=f"max(first_word) {base_filter}",
        base_labels=f"sort_array(collect_set(label) {base_filter})",
        labels="sort_array(collect_set(label) FILTER (WHERE verified))",
        score="coalesce(max(score) FILTER (WHERE verified), 0)",
    ).drop("content")


def _find_candidate_spans(
    documents: DataFrame,
    base_phrases: Sequence[LicenseTemplate],
    notices: Sequence[LicenseTemplate],
) -> DataFrame:
    """Return all candidate spans, with at least one row per document."""
    ngrams = _explode_ngrams(
        with_columns(select_texts(documents), content="xxhash64(text)")
    )
    index = broadcast(
        _build_template_index(documents.sparkSession, base_phrases, notices)
    )
    hits = project(
        ngrams.join(index, "gram_hash", "left").filter(
            "template IS NOT NULL OR nvl(place, 0) = 0"
        ),
        *_DOCUMENT_COLUMNS,
        *_TEMPLATE_COLUMNS,
        diagonal="place - template_place",
        vote="struct(place, template_place, gram = template_gram AS same_words)",
    )
    # Repartition once so that all downstream steps share a single shuffle.
    diagonals = aggregate(
        hits.repartition("doc_id", "content"),
        [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal"],
        votes="collect_set(vote)",
    )
    window_spec = "OVER (PARTITION BY doc_id, content, template ORDER BY diagonal)"
    max_gap = f"least({_MAX_SHIFT}, floor((1 - min_score) * template_words))"
    gaps_df = with_columns(
        diagonals, apart=f"diagonal - lag(diagonal) {window_spec} > {max_gap}"
    )
    bands = aggregate(
        with_columns(gaps_df, band=f"count_if(apart) {window_spec}"),
        [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band"],
        votes="sort_array(flatten(collect_list(votes)))",
    )
    return _verify_candidates(bands)


def _verify_candidates(bands: DataFrame) -> DataFrame:
    """Score each candidate span by its aligned word count and check it against `min_score`.

    Only exact n-gram matches that advance in both the document and the template are counted.
    """
    new_words = f"""least({NGRAM_WORDS},
        vote.place - chain.place, vote.template_place - chain.template_place)"""
    alignment_expr = f"""aggregate(votes,
        CAST(struct(NULL, NULL, NULL, 0)
            AS struct<start: int, place: int, template_place: int, words: int>),
        (chain, vote) -> if(vote.same_words AND {new_words} > 0,
            named_struct('start', nvl(chain.start, vote.place), 'place', vote.place,
                'template_place', vote.template_place, 'words', chain.words + {new_words}),
            chain))"""
    return project(
        with_columns(bands, aligned=alignment_expr),
        *_DOCUMENT_COLUMNS,
        "label",
        "is_base",
        first_word="CAST(aligned.start AS bigint)",
        last_word=f"aligned.place + {NGRAM_WORDS - 1}L",
        score="aligned.words / greatest(template_words, last_word - first_word + 1)",
        verified="score >= min_score",
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per n-gram (`gram`) with its position (`place`).

    Text with no n-grams produces a single row with both columns null.
    """
    passthrough_cols = df.drop("text").columns
    lowercase_expr = f"translate(text, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    words_expr = f"regexp_extract_all({lowercase_expr}, r'{_WORD_PATTERN}', 0)"
    tokenized_df = project(
        df, *passthrough_cols, words=words_expr, n_words="CAST(size(words) AS bigint)"
    )
    ngram_count = f"greatest(size(words) - {NGRAM_WORDS - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {i + 1}, {ngram_count})" for i in range(NGRAM_WORDS)
    )
    explode_expr = f"posexplode_outer(arrays_zip({slices})) AS (place, gram)"
    return with_columns(
        project(tokenized_df, *passthrough_cols, "n_words", explode_expr),
        gram_hash="xxhash64(gram)",
    )


def _build_template_index(
    spark: SparkSession,
    base_phrases: Sequence[LicenseTemplate],
    notices: Sequence[LicenseTemplate],
) -> DataFrame:
    templates = [*base_phrases, *notices]
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = [
        {
            "template": template_id,
            "label": text(template.label),
            "is_base": template_id < len(base_phrases),
            "min_score": number(template.min_score),
            "text": text(template.text),
        }
        for template_id, template in enumerate(templates)
    ]
    too_short_error = (
        f"raise_error('a template of ' || label || ' has under {NGRAM_WORDS} words')"
    )
    return project(
        _explode_ngrams(create_literal_df(spark, rows)),
        *_TEMPLATE_COLUMNS[:-1],
        "gram_hash",
        template_words=f"if(place IS NULL, {too_short_error}, n_words)",
        template_place="place",
        template_gram="gram",
    )
