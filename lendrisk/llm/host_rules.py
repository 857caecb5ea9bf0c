"""Document-level and host-level quality filters.

A host with mostly low-quality content is rejected with all its documents, including those that pass the rules.
Failure rates are shrunk towards a beta prior fitted to all hosts, so a small host is not rejected over two bad pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    var_samp,
    when,
)

from lendrisk.llm.frames import stored
from lendrisk.llm.text_statistics import COUNT_NAMES, text_counts
from lendrisk.operators.joins import join_lookup

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class FilterRules:
    """Per-document thresholds. ``max_host_failure_rate`` limits a host's smoothed rate of documents failing any rule."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def disqualifying(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document regardless of its host."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeated_percent * col("n_words"),
        }

    def suspicious(self) -> dict[str, Column]:
        """Return the failure conditions that count only against the host, as valid tables or lyrics can trigger them."""
        return {
            "symbol_heavy": col("n_symbols")
            > self.max_symbols_per_word * col("n_words"),
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and its effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to ``host_failures`` out of ``host_documents`` by the method of moments.

    Hosts are weighted equally so that large ones do not dominate. Sampling variance is subtracted first. If no variance
    remains, or it cannot be estimated (as with a single host), the prior gets the maximum strength.
    """
    failure_rate = col("host_failures") / col("host_documents")
    moments = host_counts.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("host_documents"))
    ).first()
    mean, variance, mean_inverse_size = (value or 0.0 for value in moments)
    bernoulli_variance = mean * (1 - mean)
    between_host_variance = variance - bernoulli_variance * mean_inverse_size
    if between_host_variance <= 0 or mean_inverse_size >= 1:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    strength = bernoulli_variance * (1 - mean_inverse_size) / between_host_variance - 1
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(
    checked_docs: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by non-null ``host`` into counts, a smoothed failure rate and a rejection flag."""
    host_counts = stored(
        checked_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    smoothed_rate = fit_prior(host_counts).shrink(
        col("host_failures"), col("host_documents")
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    docs: DataFrame, host: Column, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Return text counts, failed rules, host results and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``host`` is an expression over ``docs``, such as ``extract_host("url")``. ``base_failed`` is true if a disqualifying
    rule failed. A document is kept unless ``base_failed`` is true or its host is rejected. Texts are read once, in
    full, and are not shuffled.

    A null or empty text has no words and is too short. A document without a host is evaluated on document-level rules
    only, and ids are only passed through. Duplicate rows each count, a rate exactly at the threshold passes, other
    columns are ignored, and empty input produces an empty result.
    """
    failure_conditions = rules.disqualifying() | rules.suspicious()
    checked_docs = stored(
        docs.select("doc_id", host.alias("host"), text_counts("text").alias("counts"))
        .select("doc_id", "host", "counts.*")
        .withColumn("base_failed", greatest(*rules.disqualifying().values()))
        .withColumn(
            "failed_rules",
            array_compact(
                array(
                    *(
                        when(condition, name)
                        for name, condition in failure_conditions.items()
                    )
                )
            ),
        )
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return join_lookup(
        checked_docs, evaluate_hosts(checked_docs, rules), ["host"], spread_by="doc_id"
    ).select(
        "doc_id",
        *COUNT_NAMES,
        "base_failed",
        (~col("base_failed") & ~host_rejected).alias("kept"),
        "failed_rules",
        "host",
        "host_documents",
        "host_failures",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )
