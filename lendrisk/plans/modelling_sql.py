"""DuckDB SQL equivalents of the ``modelling`` outputs that need no fitted classifier or random sampling."""

from lendrisk.plans.inputs_sql import BORROWERS_CTES, IS_LABELLED
from lendrisk.schemas import MODEL_FEATURES

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}::DOUBLE, median({name}) FILTER (learns) OVER (), 0) AS {name}"
    for name in MODEL_FEATURES
)
_SCALED_COLUMNS = ", ".join(
    f"""({name} - coalesce(avg({name}) FILTER (learns) OVER (), 0))
        / if(count(DISTINCT {name}) FILTER (learns) OVER () > 1, stddev_pop({name}) FILTER (learns) OVER (), 1)
        AS {name}""" for name in MODEL_FEATURES
)

_ENCODED_CTES = f"""{BORROWERS_CTES},
encoded AS (
    SELECT *, {IS_LABELLED} AS learns,
        (revolving_utilization >= 0.30::DOUBLE)::INT + (revolving_utilization >= 0.70::DOUBLE)::INT
            AS revolving_utilization_bucket_ord
    FROM borrowers
)"""

MODEL_INPUTS = f"""{_ENCODED_CTES}
SELECT id, serious_dlq_2yrs, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_FEATURES)}
FROM encoded WHERE learns"""

STANDARDIZED_FEATURES = f"""{_ENCODED_CTES}
SELECT source_flag, id, {_SCALED_COLUMNS} FROM (SELECT source_flag, id, learns, {_IMPUTED_COLUMNS} FROM encoded)"""
