"""Streaming jobs over the log of scoring calls.

When restarted with the same ``output_dir``, each job resumes from its checkpoint without losing or
duplicating rows.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, isnull
from pyspark.sql.types import StructType

from lendrisk.functions.numbers import utc_date
from lendrisk.operators.joins import filter_by_ids
from lendrisk.operators.records import earliest_per_key
from lendrisk.operators.score_history import (
    CALL_COLUMNS,
    CALL_ORDER,
    filter_model_scores,
    get_latest_scores_per_model,
)
from lendrisk.operators.tiers import TierCuts
from lendrisk.plans.inputs import fit_portfolio_cuts
from lendrisk.plans.tiering import TIER_CUTS
from lendrisk.schemas import ID, JOIN_KEY, KEY, MODEL_NAME, SCORE, TIER
from lendrisk.settings import TierPolicy
from lendrisk.sources.store import temporary_table
from lendrisk.sources.tables import SCORE_LOG, SCORED_BOOK
from lendrisk.streaming.keyed_table import KeyedTable
from lendrisk.streaming.redeliveries import once_each
from lendrisk.streaming.runner import TriggerConfig, StreamJob

FAILED_CALLS = "quarantine/failed_calls"
PORTFOLIO_FLAGS = "book_flags"


def _load_or_fit_cuts(job: StreamJob, data_dir: str, policy: TierPolicy) -> TierCuts:
    """Load the portfolio's tier cutoffs, fitting them on the first run only so tiers are stable across restarts."""
    if not job.store.exists(TIER_CUTS):
        job.store.write_json(
            TIER_CUTS, asdict(fit_portfolio_cuts(job.store.spark, data_dir, policy))
        )
    return TierCuts(**job.store.read_json(TIER_CUTS))


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest score per borrower and model, and quarantine failed calls with their errors."""
    job = StreamJob(spark, "stream_latest_scores", data_dir, output_dir, pace)
    calls_df = job.read(SCORE_LOG)
    latest_df = get_latest_scores_per_model(calls_df)
    scores_table = KeyedTable(
        job.store, "latest_scores", latest_df.schema, [*JOIN_KEY, MODEL_NAME]
    )
    job.each_batch(scores_table.name, latest_df, "update", scores_table.upsert)
    job.append(FAILED_CALLS, calls_df.filter(isnull(SCORE)))
    job.run()
    return scores_table.settle()


def stream_high_tier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: TierPolicy = TierPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Create one alert per borrower for their first High-tier score, updating it if an earlier one arrives late.

    ``high_in_book`` flags borrowers who were High in the portfolio on the job's first run; null if they were absent.
    """
    job = StreamJob(spark, "stream_high_tier_alerts", data_dir, output_dir, pace)
    cuts = _load_or_fit_cuts(job, data_dir, policy)
    flags_df = SCORED_BOOK.read(spark, data_dir).select(
        *KEY, cuts.is_high().alias("high_in_book")
    )
    if not job.store.exists(PORTFOLIO_FLAGS):
        job.store.write(PORTFOLIO_FLAGS, flags_df.orderBy(ID))
    portfolio_df = job.store.read(PORTFOLIO_FLAGS, flags_df.schema)
    first_high_df = earliest_per_key(
        filter_model_scores(job.read(SCORE_LOG)).filter(cuts.is_high()),
        JOIN_KEY,
        CALL_ORDER,
    )
    schema = StructType([*first_high_df.schema, portfolio_df.schema["high_in_book"]])
    alerts = KeyedTable(job.store, "alerts", schema, JOIN_KEY)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as df:
            alerts.upsert(
                df.join(filter_by_ids(portfolio_df, df), JOIN_KEY, "left").select(
                    *schema.names
                ),
                batch_id,
            )

    job.each_batch(alerts.name, first_high_df, "update", upsert_alerts)
    job.run()
    return alerts.settle()


def stream_daily_tier_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: TierPolicy = TierPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the count and mean of the main model's scores per UTC day and tier, deduplicated by ``score_id``."""
    job = StreamJob(spark, "stream_daily_tier_counts", data_dir, output_dir, pace)
    cuts = _load_or_fit_cuts(job, data_dir, policy)
    daily_counts_df = (
        once_each(
            filter_model_scores(job.read(SCORE_LOG)).select(*CALL_COLUMNS), "score_id"
        )
        .groupBy(utc_date("scored_at").alias("score_day"), cuts.tier().alias(TIER))
        .agg(count("*").alias("score_count"), avg(SCORE).alias("mean_default_proba"))
    )
    read_counts = job.keep_report("daily_tier_counts", daily_counts_df)
    job.run()
    return read_counts()
