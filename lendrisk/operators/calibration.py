"""Calibrate scores to observed default rates with isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each task therefore pools its
own score range, and only the few remaining blocks are merged and pooled again. MLlib's
implementation compares rates as floats; this one compares them as exact fractions.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendrisk.operators.joins import join_lookup
from lendrisk.operators.metrics import score_counts
from lendrisk.schemas import ID, SCORE

CALIBRATED_COL = "calibrated_proba"
_TASKS_PER_MERGE = 256
_SCORE_BINS = 4096


def _make_pooling_fn() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return the per-partition PAVA step as a closure, so it runs on executors without this package installed."""

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = None
        for batch in batches:
            combined = pa.Table.from_batches(
                [batch] if blocks is None else [blocks, batch]
            )
            task, min_score, max_score, counts, defaults = (
                column.to_numpy() for column in combined.columns
            )
            while len(counts) > 1:
                # Use Python ints when cross-multiplying the counts could overflow 64 bits.
                exact_defaults = (
                    defaults.astype(object) if counts.max() >= 2**31 else defaults
                )
                is_increasing = (
                    exact_defaults[:-1] * counts[1:] < exact_defaults[1:] * counts[:-1]
                )
                if is_increasing.all():
                    break
                starts = np.flatnonzero(np.append(True, is_increasing))
                task = task[starts]
                min_score = min_score[starts]
                max_score = np.maximum.reduceat(max_score, starts)
                counts = np.add.reduceat(counts, starts)
                defaults = np.add.reduceat(defaults, starts)
            blocks = pa.record_batch(
                [task, min_score, max_score, counts, defaults], schema=batch.schema
            )
        if blocks is not None:
            yield blocks

    return pool_adjacent_violators


def fit_isotonic_blocks(
    labelled: DataFrame, tasks_per_merge: int = _TASKS_PER_MERGE
) -> DataFrame:
    """Return consecutive score ranges with strictly increasing default rates, numbered in ascending order."""
    n_partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (
        score_counts(labelled)
        .repartitionByRange(n_partitions, SCORE)
        .sortWithinPartitions(SCORE)
        .selectExpr(
            "spark_partition_id() AS task",
            f"{SCORE} AS min_score",
            f"{SCORE} AS max_score",
            "rows AS borrower_count",
            "defaults",
        )
    )
    blocks = points.mapInArrow(_make_pooling_fn(), points.schema)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / tasks_per_merge)
        regrouped_blocks = blocks.withColumn(
            "task", expr(f"int(task div {tasks_per_merge})")
        )
        sorted_blocks = regrouped_blocks.repartitionById(
            n_partitions, "task"
        ).sortWithinPartitions("min_score")
        blocks = sorted_blocks.mapInArrow(_make_pooling_fn(), points.schema)
    return blocks.selectExpr(
        "row_number() OVER (ORDER BY min_score) AS block_no",
        "min_score",
        "max_score",
        "borrower_count",
        "defaults",
        f"defaults / borrower_count AS {CALIBRATED_COL}",
    )


def apply_calibration(scored: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the default rate of the last block starting at or below each score. The first block also covers lower scores.

    A plain range join would compare every score with every block. Instead, each block is exploded into the bins of
    [0, 1] that it overlaps, and the bin (``cell``) is used as an equi-join key.
    """
    ranges = blocks.selectExpr(
        CALIBRATED_COL,
        "if(block_no = 1, 0D, min_score) AS span_start",
        "lead(min_score) OVER (ORDER BY block_no) AS span_end",
    )
    overlapping_bins = f"sequence(floor(span_start * {_SCORE_BINS}), floor(coalesce(span_end, 1D) * {_SCORE_BINS}))"
    bins = ranges.selectExpr("*", f"explode({overlapping_bins}) AS cell")
    candidates = join_lookup(
        scored.selectExpr("*", f"floor({SCORE} * {_SCORE_BINS}) AS cell"),
        bins,
        ["cell"],
        ID,
    )
    out_of_range = f"{SCORE} < span_start OR {SCORE} >= span_end"
    return candidates.filter(f"({out_of_range}) IS NOT TRUE").select(
        *scored.columns, CALIBRATED_COL
    )
