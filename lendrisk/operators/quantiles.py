"""Exact order statistics of columns of any size, without sorting or shuffling their rows.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. Here each scan builds
a bounded-size histogram instead, with the count, minimum and maximum of each bin. The counts identify the
bin containing a target rank, and the next scan refines only that bin. Each scan narrows the search by a
factor of a few thousand, so a million rows take two scans and a trillion about four. A bin whose minimum
equals its maximum needs no refinement, so heavily duplicated values resolve quickly.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, lit, percentile_approx

from lendrisk.functions.categories import ordinal
from lendrisk.functions.sql_text import case_when, literal
from lendrisk.operators.groups import GroupSpec

# A histogram has at most this many bins, plus one at either end.
NUM_BINS = 4096
_MAX_SKETCHES = 2**14
# Above this many bins, evaluating the pre-filter costs more than it saves.
_MAX_BINS_TO_FILTER = 32


class RankedValue(NamedTuple):
    """A value and its zero-based ranks: ``rows`` consecutive ranks starting at ``first_rank``."""

    value: Any
    first_rank: int
    rows: int


class _Bin(NamedTuple):
    first_rank: int
    rows: int
    low: Any
    high: Any


_SeriesKey = tuple[Any, str]
_HistogramEntry = tuple[Any, Any, int]
_EMPTY_BIN = _Bin(0, 0, None, None)

# Both expressions assign bin IDs in value order. The coarse one covers the whole numeric range, with the
# highest resolution at typical magnitudes, and separates negative values, zero and positive values.
_COARSE_BIN_EXPR = f"bigint(signum(value) * (1 + floor({NUM_BINS // 2 - 1} * (1 - 1 / (1 + sqrt(sqrt(abs(double(value)))))))))"
# The refined one splits a bin: by distinct value if it has few rows, logarithmically if it spans many orders
# of magnitude, otherwise linearly. Both bounds get their own bins, so that every scan makes progress.
_REFINED_BIN_EXPR = f"""
    CASE WHEN rows <= {NUM_BINS} THEN value WHEN value = low THEN -1 WHEN value = high THEN {NUM_BINS}
         WHEN abs(ln(abs(double(high))) - ln(abs(double(low)))) > 8
         THEN floor({NUM_BINS - 1} * (ln(abs(value)) - ln(abs(low))) / (ln(abs(high)) - ln(abs(low))))
         ELSE floor({NUM_BINS - 1} * ((value - low) / (high - low))) END"""


def _histograms(
    values: DataFrame, owner: str, cell: str
) -> dict[int, list[_HistogramEntry]]:
    """Build one histogram of ``(low, high, rows)`` entries per ``owner``. Only bin aggregates are shuffled."""
    histograms = (
        values.filter(f"value IS NOT NULL AND NOT isnan(value) AND {owner} IS NOT NULL")
        .groupBy(expr(owner), expr(cell))
        .agg(expr("min(value)"), expr("max(value)"), expr("count(*)"))
    )
    entries = defaultdict(list)
    for histogram_id, _, low, high, row_count in histograms.collect():
        entries[histogram_id].append((low, high, row_count))
    return entries


def _rank_bins(first_rank: int, entries: Iterable[_HistogramEntry]) -> list[_Bin]:
    bins = []
    for low, high, row_count in sorted(entries):
        bins.append(_Bin(first_rank, row_count, low, high))
        first_rank += row_count
    return bins


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return bins[bisect_right(bins, rank, key=lambda cell: cell.first_rank) - 1]


class OrderStatistics:
    """Exact rank lookups on numeric columns, overall or per group. Nulls and NaN are ignored.

    The constructor scans ``df`` once. Without ``by``, the only group is ``None``.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], by: GroupSpec | None = None
    ) -> None:
        self._columns = list(columns)
        self._groups = list(by.values) if by else [None]
        self._rows = df.select(
            (ordinal(*by) if by else lit(0)).alias("_group"), *columns
        )
        self._histograms = {
            self._series(self._columns)[series_index]: _rank_bins(0, entries)
            for series_index, entries in _histograms(
                self._values(self._columns), "series", _COARSE_BIN_EXPR
            ).items()
        }

    def count(self, group: Any, column: str) -> int:
        return sum(bin_.rows for bin_ in self._histograms.get((group, column), ()))

    def evident_mode(self, group: Any, column: str) -> Any:
        """Return the mode (smallest on a tie) if the initial histogram determines it, otherwise ``None``."""
        modal_bin = max(
            self._histograms.get((group, column), ()),
            key=lambda cell: cell.rows,
            default=_EMPTY_BIN,
        )
        return modal_bin.low if modal_bin.low == modal_bin.high else None

    def find(
        self, targets: Iterable[tuple[Any, str, int]]
    ) -> dict[tuple[Any, str, int], RankedValue]:
        """Look up the value at each ``(group, column, rank)``. All lookups share the same scans."""
        bins = {
            target: _find_bin_for_rank(self._histograms[target[:2]], target[2])
            for target in targets
        }
        while unresolved := {
            target: bin_ for target, bin_ in bins.items() if bin_.low != bin_.high
        }:
            refined = self._divide(
                {(target[:2], bin_) for target, bin_ in unresolved.items()}
            )
            bins |= {
                target: _find_bin_for_rank(refined[target[:2], bin_], target[2])
                for target, bin_ in unresolved.items()
            }
        return {
            target: RankedValue(bin_.low, bin_.first_rank, bin_.rows)
            for target, bin_ in bins.items()
        }

    def quantiles(
        self, probabilities: Mapping[str, Sequence[float]]
    ) -> dict[_SeriesKey, list[float | None]]:
        """Compute the requested quantiles per ``(group, column)``, with ``None`` where there are no values.

        Quantile ``q`` of ``n`` values lies at rank ``q * (n - 1)``, linearly interpolated between adjacent ranks.
        """
        ranks = {
            series: [
                Fraction(str(q)) * (self.count(*series) - 1)
                for q in probabilities[series[1]]
            ]
            for series in self._series(list(probabilities))
            if self.count(*series)
        }
        ranked_values = self.find(
            (*series, round_fn(rank))
            for series in ranks
            for rank in ranks[series]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(series: _SeriesKey, rank: Fraction) -> float:
            lower = ranked_values[*series, math.floor(rank)].value
            upper = ranked_values[*series, math.ceil(rank)].value
            return float(
                lower if lower == upper else lower + (upper - lower) * float(rank % 1)
            )

        defaults = {
            series: [None] * len(probabilities[series[1]])
            for series in self._series(list(probabilities))
        }
        return defaults | {
            series: [interpolate(series, rank) for rank in ranks[series]]
            for series in ranks
        }

    def _series(self, columns: Sequence[str]) -> list[_SeriesKey]:
        return [(group, column) for group in self._groups for column in columns]

    def _values(self, columns: Sequence[str], condition: str = "true") -> DataFrame:
        """Unpivot ``columns`` to ``(series, value)`` rows, where ``series`` indexes the list from ``_series``."""
        filtered = self._rows.filter(condition)
        exploded = filtered.selectExpr(
            "_group", f"posexplode(array({', '.join(columns)})) AS (place, value)"
        )
        return exploded.selectExpr(
            f"_group * {len(columns)} + place AS series", "value"
        )

    def _divide(
        self, bins: Collection[tuple[_SeriesKey, _Bin]]
    ) -> dict[tuple[_SeriesKey, _Bin], list[_Bin]]:
        """Refine the given bins in one scan, reading only the columns they belong to."""
        columns = sorted({column for (_, column), _ in bins})
        bins_by_series = {
            series: sorted(bin_ for key, bin_ in bins if key == series)
            for series in self._series(columns)
        }
        # Pad every series to the same number of slots in the literal arrays, so that a value is compared
        # only with the bins of its own series.
        width = max(map(len, bins_by_series.values()))
        slots = [
            (series, bin_)
            for series, series_bins in bins_by_series.items()
            for bin_ in (series_bins + [_EMPTY_BIN] * width)[:width]
        ]
        _, counts, lows, highs = map(literal, zip(*(bin_ for _, bin_ in slots)))
        candidates = [f"series * {width} + {slot}" for slot in range(width)]
        slot_expr = case_when(
            (f"value >= get({lows}, {slot}) AND value <= get({highs}, {slot})", slot)
            for slot in candidates
        )
        # Very few rows fall in any of the bins, so filter before exploding.
        bounds = sorted(
            {(name, literal(bin_.low), literal(bin_.high)) for (_, name), bin_ in bins}
        )
        predicates = [
            f"{name} >= {low} AND {name} <= {high}" for name, low, high in bounds
        ]
        binned = (
            self._values(
                columns,
                (
                    " OR ".join(predicates)
                    if len(predicates) <= _MAX_BINS_TO_FILTER
                    else "true"
                ),
            )
            .selectExpr("value", f"{slot_expr} AS slot")
            .selectExpr(
                "*",
                f"get({counts}, slot) AS rows",
                f"get({lows}, slot) AS low",
                f"get({highs}, slot) AS high",
            )
        )
        entries = _histograms(binned, "slot", _REFINED_BIN_EXPR)
        refined = {
            slots[slot]: _rank_bins(slots[slot][1].first_rank, entries[slot])
            for slot in entries
        }
        if any(
            sum(sub_bin.rows for sub_bin in refined.get((series, bin_), ()))
            != bin_.rows
            for series, bin_ in bins
        ):
            raise RuntimeError(
                "the rows changed between two scans; exact ranks need a stable input"
            )
        return refined


def grouped_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]], by: GroupSpec | None
) -> dict[tuple[Any, str], list[float | None]]:
    """Compute exact, linearly interpolated quantiles per ``(group, column)``."""
    return OrderStatistics(df, list(probabilities), by).quantiles(probabilities)


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles per column, without grouping."""
    return {
        column: values
        for (_, column), values in grouped_quantiles(df, probabilities, None).items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        column: median
        for column, (median,) in exact_quantiles(
            df, dict.fromkeys(columns, [0.5])
        ).items()
    }


def compute_mode(df: DataFrame, column: str) -> Any:
    """Return the most frequent non-null value (smallest on a tie), or ``None`` if there is none."""
    counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(F.count("*").alias("_rows"))
    )
    mode_row = counts.orderBy(desc("_rows"), column).first()
    return mode_row[column] if mode_row else None


def approx_quantiles(
    value: str, quantiles: float | list[float], rank_error: float
) -> Column:
    """Build an aggregate that estimates quantiles in one scan, with relative rank error at most ``rank_error``."""
    return percentile_approx(value, quantiles, math.ceil(2 / rank_error))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of partitions, since a single task must merge a sketch from each."""
    return df.coalesce(_MAX_SKETCHES)
