"""Classify document quality by combining a text classifier with a site-level prior.

The proportion of good documents is modelled at three levels: corpus, host, and path within a host.
The variances between hosts and between paths are estimated from the corpus by the method of
moments, as in hierarchical credibility theory. A site with many documents is estimated mostly from
its own data, while a sparse one is shrunk toward its parent level. The site's posterior is the
prior for each of its documents, and is updated with the classifier's evidence by Bayes' rule.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from throttlescope.functions.syntax import number
from throttlescope.llm.corpus import select_texts, exclude_ids
from throttlescope.llm.quality_model import (
    MAX_TRAINING_ROWS,
    fit_quality_model,
    text_features,
)
from throttlescope.operators.frames import aggregate, with_columns, project
from throttlescope.operators.joins import lookup_join
from throttlescope.runtime import materialize

# SQL expressions for the host and first path segment, for corpora with a `url` column.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/')"

# Clip priors this far from 0 and 1 so that the text score can always override the site prior.
_MIN_PROBABILITY = 0.001
_MIN_VARIANCE = 1e-9
_MAX_GAIN = 10


@dataclass(frozen=True)
class Hierarchy:
    """The corpus-wide mean of `text_score` and its variance component at each level."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float

    def share_behind(self, mean_score: str) -> str:
        """Build SQL estimating a site's proportion of good documents from their mean `text_score`.

        An uncertain classifier keeps all scores near the mean, which scales down the differences
        between sites by the ratio of score variance to binary label variance. The estimate corrects
        for this. A null `mean_score` falls back to the corpus mean.
        """
        variance = self.between_hosts + self.between_paths + self.within_paths
        gain = min(max(self.mean * (1 - self.mean) / variance, 1), _MAX_GAIN)
        proportion = f"{number(self.mean)} + {number(gain)} * nvl({mean_score} - {number(self.mean)}, 0)"
        return (
            f"least(greatest({proportion}, {_MIN_PROBABILITY}), {1 - _MIN_PROBABILITY})"
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = URL_HOST,
    path: str = URL_PATH,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the `shrink_by_site` scores for each row, with `kept` set if `score >= threshold`.

    `host` and `path` are SQL expressions over `documents`. The classifier is trained on at most
    `max_training_rows` of the `labels`, while site statistics use all rows. Texts are read once and
    never shuffled. Null or blank text scores 0, and long text is not truncated.

    Every row is scored, including duplicates and rows with a null id. Extra columns are ignored,
    and empty input returns no rows.
    """
    df = select_texts(
        documents, host=f"CAST({host} AS string)", path=f"CAST({path} AS string)"
    )
    df = with_columns(df, blank=r"text NOT RLIKE r'\S'")
    features_df = materialize(df.withColumn("features", text_features()).drop("text"))
    model = fit_quality_model(
        features_df.filter("NOT blank"), labels, max_training_rows
    )
    log_odds = f"if(blank, double('-inf'), {model.log_odds('features')})"
    scored = shrink_by_site(
        project(features_df, "doc_id", "host", "path", log_odds=log_odds)
    )
    return with_columns(scored, kept=f"score >= {threshold}")


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, **options: object
) -> DataFrame:
    """Drop the documents that `classify_quality` rejects.

    Rows with a null id are kept. Rows that share an id are all dropped if any of them is rejected.
    """
    predictions = classify_quality(documents, labels, **options)
    return exclude_ids(
        documents, materialize(predictions.filter("NOT kept").select("doc_id"))
    )


def shrink_by_site(predictions: DataFrame) -> DataFrame:
    """Combine any classifier's `log_odds` for each `doc_id` with its `host` and `path` priors.

    - `text_score`: the probability that the document is good, from the classifier alone.
    - `host_score`: the posterior proportion of good documents on its host.
    - `path_score`: the leave-one-out posterior for its path, so no document is counted twice.
    - `score`: the probability that the document is good, given both its text and `path_score`.

    A null path is treated as a separate path of its host. Rows with a null host get the
    corpus-wide proportion.
    """
    scored = project(
        predictions,
        "doc_id",
        "log_odds",
        text_score="1 / (1 + exp(-log_odds))",
        host_key="nvl2(host, xxhash64(host), NULL)",
        path_key="nvl2(host, xxhash64(host, path), NULL)",
    )
    path_aggs = {
        "n": "count(*)",
        "good": "sum(text_score)",
        "scatter": "count(*) * var_pop(text_score)",
    }
    path_stats = materialize(aggregate(scored, ["host_key", "path_key"], **path_aggs))
    hierarchy, host_stats = _fit_hierarchy(path_stats)
    posteriors = materialize(_site_posteriors(path_stats, host_stats, hierarchy))
    corpus_prior = hierarchy.share_behind("NULL")
    leave_one_out_mean = (
        "(good - text_score + prior_documents * path_prior) / (n - 1 + prior_documents)"
    )
    return project(
        lookup_join(scored, posteriors, "path_key", "left", identity="doc_id"),
        "doc_id",
        "text_score",
        host_score=hierarchy.share_behind("host_posterior"),
        path_score=hierarchy.share_behind(leave_one_out_mean),
        score=f"1 / (1 + exp({_logit(corpus_prior)} - {_logit('path_score')} - log_odds))",
    )


def _fit_hierarchy(path_stats: DataFrame) -> tuple[Hierarchy, DataFrame]:
    """Return the variance components and each host's precision-weighted sums over its paths."""
    pooled = aggregate(
        path_stats,
        ["host_key"],
        paths="count(*)",
        documents="sum(n)",
        inner_scatter="sum(scatter)",
        outer_scatter="sum(good * good / n) - pow(sum(good), 2) / sum(n)",
        effective="sum(n) - sum(pow(n, 2)) / sum(n)",
    )
    within_paths = _floored_variance("sum(inner_scatter)", "sum(documents - paths)")
    excess_sum_sq = f"sum(outer_scatter) - sum(paths - 1) * {within_paths}"
    path_variances = aggregate(
        pooled,
        [],
        inner=within_paths,
        outer=_floored_variance(excess_sum_sq, "sum(effective)"),
    ).first()
    weight = _path_precision(path_variances.outer, path_variances.inner)
    host_stats = materialize(
        aggregate(
            path_stats,
            ["host_key"],
            weight=f"sum({weight})",
            sum=f"sum({weight} * good / n)",
        )
    )
    excess_sum_sq = (
        "sum(sum * sum / weight) - pow(sum(sum), 2) / sum(weight) - (count(*) - 1)"
    )
    effective_weight = (
        "if(count(*) > 1, sum(weight) - sum(weight * weight) / sum(weight), NULL)"
    )
    between_hosts = (
        aggregate(
            host_stats, [], variance=_floored_variance(excess_sum_sq, effective_weight)
        )
        .first()
        .variance
    )
    credibility = f"weight / (1 + weight * {number(between_hosts)})"
    mean = f"coalesce(sum({credibility} * sum / weight) / sum({credibility}), 0.5)"
    corpus_stats = aggregate(host_stats, [], mean=mean).first()
    return (
        Hierarchy(
            corpus_stats.mean, between_hosts, path_variances.outer, path_variances.inner
        ),
        host_stats,
    )


def _site_posteriors(
    path_stats: DataFrame, host_stats: DataFrame, hierarchy: Hierarchy
) -> DataFrame:
    """Return each path's sums, its host's posterior, and a prior based on the host's other paths.

    `prior_documents` is the effective sample size of that prior, in documents of the path.
    """
    prior_weight = number(1 / hierarchy.between_hosts)
    prior_sum = number(hierarchy.mean / hierarchy.between_hosts)
    path_weight = _path_precision(hierarchy.between_paths, hierarchy.within_paths)
    return project(
        lookup_join(path_stats, host_stats, "host_key", identity="path_key"),
        "path_key",
        "n",
        "good",
        host_posterior=f"(sum + {prior_sum}) / (weight + {prior_weight})",
        others_weight=f"greatest(weight - {path_weight}, 0) + {prior_weight}",
        path_prior=f"(greatest(sum - {path_weight} * good / n, 0) + {prior_sum}) / others_weight",
        prior_documents=f"""{number(hierarchy.within_paths)}
            / ({number(hierarchy.between_paths)} + 1 / others_weight)""",
    )


def _path_precision(between_paths: float, within_paths: float) -> str:
    """Build SQL for the precision of an `n`-document path mean as an estimate of the host mean."""
    return f"1 / ({number(between_paths)} + {number(within_paths)} / n)"


def _floored_variance(numerator: str, denominator: str) -> str:
    return f"greatest(try_divide({numerator}, {denominator}), {number(_MIN_VARIANCE)})"


def _logit(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"
