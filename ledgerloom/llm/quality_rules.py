"""Deterministic quality rules based on simple counts and a likelihood ratio against trusted text.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): word bigrams
are hashed into buckets, and a multinomial over the buckets is fitted to both the trusted text and the
raw corpus. A document passes if its mean log-ratio per n-gram reaches a fixed threshold.
Fitting shuffles only bucket totals, and evaluation is a single expression per row.

Long alphanumeric runs are masked before hashing, which leaves function words and punctuation.
Otherwise a good document could be rejected for its topic, or for having many duplicates in the corpus.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.frames import constant_array, let, text_or_empty

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32
_MASKED_WORD_PATTERN = r"[\p{L}\d]{4,}"
_NUM_BUCKETS = 1 << 15


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the per-bucket `log_ratios` returned by `fit_log_ratios`.

    If the corpus is as clean as the trusted text, log-ratios are centred on 0. The threshold is set below
    that so a clean corpus loses no documents, whereas a quantile cutoff would always drop a fixed fraction.
    """

    log_ratios: Sequence[float]
    min_log_ratio: float = -0.6
    min_words: int = 50
    max_repeat_percent: int = 50

    def measures(self) -> Column:
        """Return a struct of metrics and pass/fail flags for the `text` column; see `evaluate_quality_rules`."""
        text = text_or_empty()
        return let(
            _split_words(text),
            lambda words: let(
                struct(
                    size(words).cast("long").alias("n_words"),
                    length(array_join(words, "")).cast("long").alias("word_chars"),
                    regexp_count(text, lit(_SYMBOL_PATTERN))
                    .cast("long")
                    .alias("n_symbols"),
                    _count_repeated_lines(text).cast("long").alias("n_dup_lines"),
                    _count_words_in_repeated_windows(words)
                    .cast("long")
                    .alias("n_repeat_words"),
                    self._mean_log_ratio(text).alias("log_ratio"),
                ),
                self._with_verdicts,
            ),
        )

    def _with_verdicts(self, metrics: Column) -> Column:
        num_words = metrics["n_words"]
        num_repeated = metrics["n_repeat_words"]
        base_failed = (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeat_percent * num_words
        )
        passed = ~base_failed & (metrics["log_ratio"] >= self.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    def _mean_log_ratio(self, text: Column) -> Column:
        ratios = constant_array(self.log_ratios, "double")

        def mean(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + ratios[bucket]
            )
            return total / greatest(size(buckets), lit(1))

        return let(_ngram_buckets(text, len(self.log_ratios)), mean)


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    num_buckets: int = _NUM_BUCKETS,
    smoothing: float = 1.0,
) -> list[float]:
    """Return the log-ratio of each bucket's relative frequency in `trusted` to that in `corpus`.

    `smoothing` is added to every trusted bucket count, and the corpus is smoothed proportionally, so a
    small trusted sample shrinks the log-ratios towards 0. With no trusted text, they are all 0.
    """
    tagged_corpus = corpus.selectExpr(
        "text", "true AS in_corpus", "false AS is_trusted"
    )
    return _compute_log_ratios(
        tagged_corpus.union(trusted.selectExpr("text", "false", "true")),
        num_buckets,
        smoothing,
    )


def fit_log_ratios_within(
    corpus: DataFrame,
    is_trusted: Column,
    num_buckets: int = _NUM_BUCKETS,
    smoothing: float = 1.0,
) -> list[float]:
    """Single-scan `fit_log_ratios` for a trusted subset of the corpus. A null `is_trusted` counts as false."""
    tagged = corpus.select(
        "text", lit(True).alias("in_corpus"), is_trusted.alias("is_trusted")
    )
    return _compute_log_ratios(tagged, num_buckets, smoothing)


def _compute_log_ratios(
    tagged: DataFrame, num_buckets: int, smoothing: float
) -> list[float]:
    totals = (
        tagged.withColumn(
            "bucket", explode(_ngram_buckets(text_or_empty(), num_buckets))
        )
        .groupBy("bucket")
        .agg(count_if("in_corpus"), count_if("is_trusted"))
    )
    corpus_counts = [0] * num_buckets
    trusted_counts = [0] * num_buckets
    for bucket, corpus_count, trusted_count in totals.collect():
        corpus_counts[bucket], trusted_counts[bucket] = corpus_count, trusted_count
    scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
    count_pairs = zip(trusted_counts, corpus_counts, strict=True)
    return [
        round(math.log((trusted + smoothing) / (corpus * scale + smoothing)), 3)
        for trusted, corpus in count_pairs
    ]


def evaluate_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's `doc_id`, the counts below, its mean `log_ratio`, `base_failed` and `kept`.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total character count
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by any trigram that occurs more than once

    `base_failed` means too few words or too many repeated words. For null or empty text, all metrics
    are 0 and `base_failed` is true. The log-ratio threshold is inclusive.
    """
    return documents.select("doc_id", inline(array(rules.measures())))


def filter_by_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that `evaluate_quality_rules` marks as `kept`, preserving all columns."""
    return documents.filter(rules.measures()["kept"])


def _split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")


def _ngram_buckets(text: Column, num_buckets: int) -> Column:
    """Mask long words and return the hash bucket of each bigram. The last word is paired with null."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return zip_with(
            words,
            next_words,
            lambda first, second: pmod(F.hash(first, second), lit(num_buckets)),
        )

    return let(
        _split_words(regexp_replace(text, _MASKED_WORD_PATTERN, "word")), hash_bigrams
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a repeated window, in O(n log n) time however repetitive the text is.

    Each window is encoded as an integer holding a short hash and its start position, then sorted to find
    duplicate hashes. Only those few candidates are sorted again by their words, to rule out hash collisions.
    """

    def window_words(start: Column) -> list[Column]:
        return [words[position] for position in _window_positions(start)]

    def encode_window(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window_words(start)), _POSITION_BITS) + start

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window_words(start)).alias("words"), start.alias("start")
        )

    codes = transform(F.slice(words, _WINDOW_WORDS, size(words)), encode_window)
    candidates = _filter_duplicate_keys(
        codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, decode_window), lambda window: window["words"]
    )
    covered_positions = transform(
        duplicates, lambda window: array(*_window_positions(window["start"]))
    )
    return size(array_distinct(flatten(covered_positions)))


def _window_positions(start: Column) -> list[Column]:
    return [start, *(start + offset for offset in range(1, _WINDOW_WORDS))]


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
