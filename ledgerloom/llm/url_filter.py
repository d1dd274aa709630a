"""URL filtering by explicit allow/block rules, falling back to a model trained on rule-labelled URLs.

Two character-level Markov models are trained, one on accepted and one on rejected URLs. Each
interpolates contexts of all lengths with Witten-Bell smoothing. A URL's score is its per-character
log-likelihood ratio, calibrated to a probability on held-out examples. The models are DataFrames
and scoring is a join, so neither has to fit in memory.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    tanh,
    translate,
    var_pop,
    when,
)

from ledgerloom.llm.frames import (
    broadcast_if_small,
    hash_bucket,
    text_digest,
    text_or_empty,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.storage import freeze

_CLASSES = ("accepted", "rejected")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram statistics: each `gram`'s count, and its total and distinct continuation counts.

    The log-odds of acceptance are `slope * (log_ratio - midpoint)`.
    """

    grams: DataFrame
    order: int
    slope: float = 1.0
    midpoint: float = 0.0

    def log_ratios(self, urls_df: DataFrame) -> DataFrame:
        """Compute `log_ratio` per `url_key` from the `url` column. Each distinct window is scored once."""
        windows_df = _windows(_spellings(urls_df).distinct(), self.order)
        ratios_df = freeze(self._window_ratios(windows_df.select("window").distinct()))
        scored_df = lookup(windows_df, broadcast_if_small(ratios_df), "window")
        return scored_df.groupBy("url_key").agg(
            avg("log_ratio").cast("double").alias("log_ratio")
        )

    def probability(self, log_ratio: Column) -> Column:
        return (1 + tanh(self.slope * (log_ratio - self.midpoint) / 2)) / 2

    def _window_ratios(self, windows_df: DataFrame) -> DataFrame:
        """Compute the log-ratio of each window's last character, as a decimal so that sums are deterministic."""
        suffixes_df = windows_df.select(
            "window", _explode_context_lengths(self.order)
        ).select(
            "*",
            _window_suffix().alias("gram"),
            left(_window_suffix(), col("length")).alias("context"),
        )
        context_cols = [
            f"{label}_{stat}" for label in _CLASSES for stat in ("total", "kinds")
        ]
        contexts_df = self.grams.select(col("gram").alias("context"), *context_cols)
        counts_df = lookup(
            suffixes_df, self.grams.select("gram", *_CLASSES), "gram", "left"
        )
        levels_df = (
            lookup(counts_df, contexts_df, "context", "left")
            .fillna(0)
            .groupBy("window")
            .agg(
                sort_array(
                    collect_list(struct("length", *_CLASSES, *context_cols))
                ).alias("levels")
            )
        )
        accepted_prob, rejected_prob = (
            _witten_bell(col("levels"), label) for label in _CLASSES
        )
        return levels_df.select(
            "window",
            log(accepted_prob / rejected_prob).cast("decimal(8, 5)").alias("log_ratio"),
        )


def fit_url_model(
    examples_df: DataFrame, order: int = 5, num_folds: int = 5
) -> UrlModel:
    """Fit a model on the `url` and `accepted` columns, with contexts of up to `order` characters.

    One of `num_folds` folds is held out for calibration. URLs are deduplicated within each class, and
    rows with a null `accepted` are ignored. If the held-out scores don't separate the classes, the
    uncalibrated log-ratio is used as the log-odds.
    """
    labelled_df = freeze(
        _spellings(examples_df.filter("accepted IS NOT NULL"), "accepted").distinct()
    )
    is_holdout = hash_bucket(num_folds, "text") == 0
    model = UrlModel(
        freeze(_count_ngrams(labelled_df.filter(~is_holdout), order)), order
    )

    holdout_df = labelled_df.filter(is_holdout).select(
        col("text").alias("url"), "accepted"
    )
    scored_df = lookup(
        holdout_df.withColumn("url_key", _url_key()),
        model.log_ratios(holdout_df),
        "url_key",
    )
    moments = (
        scored_df.groupBy("accepted")
        .agg(avg("log_ratio"), var_pop("log_ratio"))
        .collect()
    )
    if len(moments) < len(_CLASSES):
        return model
    (_, rejected_mean, rejected_variance), (_, accepted_mean, accepted_variance) = (
        sorted(moments)
    )
    variance = (rejected_variance + accepted_variance) / 2
    if accepted_mean <= rejected_mean or not variance:
        return model
    # For two Gaussian classes with equal priors and equal variance, the log-odds are linear in the score.
    return replace(
        model,
        slope=round((accepted_mean - rejected_mean) / variance, 6),
        midpoint=round((accepted_mean + rejected_mean) / 2, 6),
    )


def apply_url_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and that rule's decision as `accepted`.

    A null URL, or one without "://", has an empty host and path. Among rules of equal length, block
    rules take precedence. Existing columns with these names are replaced.
    """
    url = text_or_empty("url")
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"), lit(rule.allow).alias("allow")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.allow)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, allow: boolean>")
    )
    url_parts = {
        "host": translate(
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ),
        "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }
    return pages_df.withColumns(url_parts).withColumns(
        {"rule": best_match["name"], "accepted": best_match["allow"]}
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `allow_probability` for each row.

    The matching rule determines the verdict, "allow" or "block". If none matches, the URL is allowed when
    its probability is at least `threshold`. If no `model` is given, one is fitted on the pages that match
    a rule; if there are none, every probability is 0.5. A null URL is treated as an empty string.
    """
    labelled_df = apply_url_rules(pages_df.select("page_id", "url"), rules)
    model = model or fit_url_model(labelled_df)
    scored_df = lookup(
        labelled_df.withColumn("url_key", _url_key()),
        model.log_ratios(labelled_df),
        "url_key",
    )
    probability = model.probability(col("log_ratio"))
    verdict = when(coalesce("accepted", probability >= threshold), "allow").otherwise(
        "block"
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        probability.alias("allow_probability"),
    )


def _normalized_url() -> Column:
    """Normalise `url` for the models: lower-case it and map every digit to 0, since digits are mostly ids."""
    replacements = string.ascii_lowercase + "0" * len(string.digits)
    return translate(
        text_or_empty("url"), string.ascii_uppercase + string.digits, replacements
    )


def _url_key() -> Column:
    return text_digest(_normalized_url())


def _spellings(urls_df: DataFrame, *extra_cols: str) -> DataFrame:
    return urls_df.select(_normalized_url().alias("text"), *extra_cols)


def _windows(normalized_df: DataFrame, order: int) -> DataFrame:
    """Explode into sliding windows: each character, and the end marker, with the `order` characters before it."""
    padded = concat(lit(_START * order), "text", lit(_END))
    windows = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    keyed_df = normalized_df.withColumn("url_key", text_digest(col("text")))
    return keyed_df.withColumn("window", explode(windows)).drop("text")


def _explode_context_lengths(order: int) -> Column:
    return explode(sequence(lit(0), lit(order))).alias("length")


def _window_suffix() -> Column:
    return right("window", col("length") + 1)


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, then derive all lower-order and context counts from them."""
    accepted = col("accepted")
    ngrams_df = (
        _windows(labelled_df, order)
        .groupBy("window")
        .agg(
            count_if(accepted).alias("accepted"), count_if(~accepted).alias("rejected")
        )
        .select("*", _explode_context_lengths(order))
        .groupBy(_window_suffix().alias("gram"))
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    exploded_df = ngrams_df.select(explode(lit([False, True])).alias("continues"), "*")
    is_continuation = col("continues")
    aggregates = []
    for label in _CLASSES:
        aggregates += [
            F.sum(when(~is_continuation, col(label))).alias(label),
            F.sum(when(is_continuation, col(label))).alias(f"{label}_total"),
            count_if(is_continuation & (col(label) > 0)).alias(f"{label}_kinds"),
        ]
    gram_or_context = left("gram", length("gram") - is_continuation.cast("int"))
    return exploded_df.groupBy(gram_or_context.alias("gram")).agg(*aggregates)


def _witten_bell(levels: Column, label: str) -> Column:
    """Interpolate from the shortest context up. More distinct continuations give the lower order more weight."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        num_distinct = level[f"{label}_kinds"]
        return when(
            total > 0,
            (level[label] + num_distinct * lower_order_prob) / (total + num_distinct),
        ).otherwise(lower_order_prob)

    return aggregate(levels, lit(_UNSEEN_PROBABILITY), interpolate)
