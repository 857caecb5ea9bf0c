"""A grouping with known cardinality, so that per-group statistics are safe to collect or broadcast."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from lendrisk.functions.sql_text import literal


class GroupSpec(NamedTuple):
    """A grouping column and the small set of values to compute statistics for. Other rows are filtered out."""

    column: str
    values: Sequence[Any]

    def members(self, df: DataFrame) -> DataFrame:
        return df.filter(
            " OR ".join(f"{self.column} <=> {literal(value)}" for value in self.values)
        )
