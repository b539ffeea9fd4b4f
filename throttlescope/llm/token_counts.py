"""Exact token statistics for a corpus, derived from one histogram of document lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram is comparatively
tiny. All statistics below are computed from its suffix sums without tokenizing the text again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from throttlescope.llm.corpus import select_texts
from throttlescope.llm.tasks import map_text_bytes
from throttlescope.llm.tokenizing import TOKEN_ID_BYTES, broadcast_encoder
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.ranks import add_running_totals
from throttlescope.runtime import materialize

WHOLE_CORPUS = "'all'"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, subset: str = WHOLE_CORPUS
) -> DataFrame:
    """Return `doc_id`, the value of the SQL expression `subset`, and `n_tokens` for every row."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    token_count = map_text_bytes(
        lambda text: len(encoder.get()(text)) // TOKEN_ID_BYTES, "bigint"
    )
    return select_texts(documents, subset=subset).select(
        "doc_id", "subset", token_count.alias("n_tokens")
    )


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str, subset: str = WHOLE_CORPUS
) -> DataFrame:
    """Return the document count `n_documents` for each `subset` and length `n_tokens`.

    - `longer_documents`, `longer_tokens`: the suffix sums over all greater lengths.
    - `total_documents`, `total_tokens`: the totals for the subset.
    - `quantile`: the fraction of documents with at most this length.
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.

    All rows are counted, including duplicates and rows with a null id. A null `subset` forms its
    own group. Null and empty texts have length 0, and long text is counted in full. Extra columns
    are ignored. Empty input returns no rows.
    """
    lengths = project(
        count_tokens(documents, tokenizer_path, subset), "subset", value="n_tokens"
    )
    counts = aggregate(
        lengths, ["subset", "value"], documents="count(*)", tokens="sum(value)"
    )
    return project(
        add_running_totals(materialize(counts), ["subset"], ["documents", "tokens"]),
        "subset",
        n_tokens="value",
        n_documents="documents",
        longer_documents="documents_total - documents_upto",
        longer_tokens="tokens_total - tokens_upto",
        total_documents="documents_total",
        total_tokens="tokens_total",
        quantile="documents_upto / documents_total",
        truncated_tokens="total_tokens - longer_tokens + n_tokens * longer_documents",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, per subset and `share`, the smallest `n_tokens` with `quantile` >= `share`."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter("quantile >= share")
    return aggregate(candidates, ["subset", "share"], n_tokens="min(n_tokens)")


def compute_truncation_stats(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Count truncated documents and kept and lost tokens per subset and `context_limit`."""
    exploded = histogram.withColumn("context_limit", explode(lit(list(context_limits))))
    # Suffix sums decrease with length, so the minimum within the limit is the value at the limit.
    over_limit = aggregate(
        exploded,
        ["subset", "context_limit", "total_tokens"],
        cut_documents="min(if(n_tokens <= context_limit, longer_documents, total_documents))",
        their_tokens="min(if(n_tokens <= context_limit, longer_tokens, total_tokens))",
    )
    return with_columns(
        over_limit,
        lost_tokens="their_tokens - context_limit * cut_documents",
        kept_tokens="total_tokens - lost_tokens",
    ).drop("their_tokens")
