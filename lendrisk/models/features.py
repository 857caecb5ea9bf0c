"""Imputation and scaling for the fourteen model features.

MLlib's ``Imputer`` approximates medians without interpolating and its ``StandardScaler`` uses the sample standard
deviation. Exact statistics are fitted here instead and added to the pipeline as a ``SQLTransformer``,
so a saved model can be loaded with Spark alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrisk.functions import borrower
from lendrisk.functions.sql_text import literal
from lendrisk.operators.quantiles import exact_medians
from lendrisk.schemas import BUCKET_ORDINAL, MODEL_FEATURES

FEATURES_COL = "features"


def with_model_features(borrowers: DataFrame) -> DataFrame:
    """Add the ordinal-encoded utilization bucket, the only feature not stored in the borrowers table."""
    return borrowers.withColumn(BUCKET_ORDINAL, borrower.utilization_ordinal())


@dataclass(frozen=True)
class Preprocessing:
    """Per-feature medians for imputing nulls, plus means and standard deviations for scaled features."""

    medians: Mapping[str, float]
    means: Mapping[str, float] = field(default_factory=dict)
    deviations: Mapping[str, float] = field(default_factory=dict)

    def sql(self, feature: str) -> str:
        imputed = f"coalesce(double({feature}), {literal(self.medians[feature])})"
        if feature not in self.means:
            return imputed
        return f"({imputed} - {literal(self.means[feature])}) / {literal(self.deviations[feature])}"

    def apply(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select ``passthrough_cols`` followed by the preprocessed features."""
        return df.selectExpr(
            *passthrough_cols, *(f"{self.sql(name)} AS {name}" for name in self.medians)
        )

    def vector(self) -> Column:
        return array_to_vector(
            F.expr(f"array({', '.join(map(self.sql, self.medians))})")
        )

    def stages(self) -> list[Transformer]:
        """Return pipeline stages that add the same vector as ``vector()`` without modifying the original columns."""
        inputs = {f"_input_{name}": self.sql(name) for name in self.medians}
        columns = ", ".join(f"{expr} AS {name}" for name, expr in inputs.items())
        return [
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(inputCols=list(inputs), outputCol=FEATURES_COL),
        ]


def fit_imputer(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> Preprocessing:
    """Compute exact medians for imputation, defaulting to 0 for a feature with no non-null values."""
    return Preprocessing(
        {name: median or 0.0 for name, median in exact_medians(df, features).items()}
    )


def fit_scaler(
    df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    imputer: Preprocessing | None = None,
) -> Preprocessing:
    """Compute the mean and population standard deviation of each imputed feature.

    An imputer is fitted first if none is given. Constant features are only centred.
    """
    imputer = imputer or fit_imputer(df, features)
    moments = (
        imputer.apply(df, [])
        .selectExpr(
            *(
                f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), "
                f"array(zeroifnull(min({name})), 1D))"
                for name in features
            )
        )
        .first()
    )
    means, stddevs = zip(*moments)
    return Preprocessing(
        imputer.medians, dict(zip(features, means)), dict(zip(features, stddevs))
    )
