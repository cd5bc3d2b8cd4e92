"""Document-level quality rules and host-level blocking.

If most of a host's pages fail, its passing pages are rejected too. Most hosts have too few pages
for their raw failure rate to be reliable, so every rate is shrunk towards a beta prior fitted to
all hosts (empirical Bayes).
"""

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_pop,
)

from pageledger.llm.columns import apply_elementwise, text_bytes, expand_struct
from pageledger.scratch import broadcast_if_small, stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document rules and for blocking hosts.

    ``prior_documents`` bounds the prior's effective sample size, which would otherwise be infinite
    when all hosts have similar failure rates.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    mean_word_chars: tuple[int, int] = (2, 14)
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 200.0)

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over ``METRIC_COLUMNS``."""
        words, chars, symbols, dup_lines, repeats, lines = map(col, METRIC_COLUMNS)
        min_mean_chars, max_mean_chars = self.mean_word_chars
        return {
            "too_short": words < self.min_words,
            "repeats_words": 100 * repeats > self.max_repeat_percent * words,
            "many_symbols": 100 * symbols > self.max_symbol_percent * words,
            "repeats_lines": 100 * dup_lines > self.max_dup_line_percent * lines,
            "odd_words": ~chars.between(min_mean_chars * words, max_mean_chars * words),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, given by its mean and effective sample size in documents."""

    mean: float
    documents: float

    def shrink(self, failed: Column, total: Column) -> Column:
        """Return the posterior mean failure rate given ``failed`` out of ``total`` documents."""
        return (failed + self.mean * self.documents) / (total + self.documents)


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``METRIC_COLUMNS``, rule failures and host status for each row of ``docs``.

    ``kept`` is true if the document passes every rule and its host is not blocked. Null or empty
    text has no words and fails as too short. Documents with a null host are evaluated on the
    document rules only and are excluded from the prior. Duplicate rows are each counted and
    returned. A rate exactly at a threshold passes. Text is never truncated, columns other than
    ``doc_id``, ``text`` and those used by ``host`` are ignored, and empty input gives empty output.
    """
    metrics = apply_elementwise(
        measure_text, text_bytes(), ", ".join(f"{m} long" for m in METRIC_COLUMNS)
    )
    docs_with_host = docs.select("doc_id", "text", host.cast("string").alias("host"))
    failures = rules.failures()
    evaluated_docs = stage(
        expand_struct(docs_with_host, metrics).drop("text")
    ).withColumns({**failures, "failed": reduce(or_, failures.values())})
    host_status = stage(
        evaluate_hosts(evaluated_docs, rules).select(
            "host", "host_failure_rate", "host_blocked"
        )
    )
    return (
        evaluated_docs.join(broadcast_if_small(host_status), "host", "left")
        .fillna({"host_blocked": False})
        .withColumn("kept", ~(col("failed") | col("host_blocked")))
    )


def evaluate_hosts(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``apply_host_rules`` output by host: failure counts, shrunk rate and blocked flag.

    A host is blocked only if both its raw and shrunk rates exceed the threshold, so the prior can
    prevent a block but never cause one.
    """
    failure_counts = [
        count_if(name).alias(f"n_{name}") for name in (*rules.failures(), "failed")
    ]
    docs_with_host = evaluated_docs.filter(col("host").isNotNull())
    host_stats = stage(
        docs_with_host.groupBy("host").agg(
            count("*").alias("n_documents"), *failure_counts
        )
    )
    failed = col("n_failed")
    total = col("n_documents")
    shrunk_rate = fit_prior(host_stats, *rules.prior_documents).shrink(failed, total)
    is_blocked = least(shrunk_rate, failed / total) > rules.max_host_failure_rate
    return host_stats.withColumns(
        {"host_failure_rate": shrunk_rate, "host_blocked": is_blocked}
    )


def fit_prior(
    host_stats: DataFrame, min_strength: float, max_strength: float
) -> BetaPrior:
    """Fit the prior by the method of moments, weighting hosts equally so that none dominates.

    Only the variance in excess of sampling noise is attributed to differences between hosts.
    """
    rate = col("n_failed") / col("n_documents")
    moments = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    mean, variance, mean_inverse_count = (moment or 0.0 for moment in moments)
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_count
    if excess_variance <= 1e-12:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(
            max((max_variance - variance) / excess_variance, min_strength), max_strength
        ),
    )


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``METRIC_COLUMNS`` values for UTF-8 text. Blank lines are ignored."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by ``REPEAT_WINDOW``-word n-grams that occur more than once."""

    def iter_ngrams():
        return zip(*(words[offset:] for offset in range(REPEAT_WINDOW)))

    counts = Counter(iter_ngrams())
    if len(counts) > len(words) - REPEAT_WINDOW:
        return 0
    covered = end = 0
    for start, ngram in enumerate(iter_ngrams()):
        if counts[ngram] > 1:
            covered += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return covered
