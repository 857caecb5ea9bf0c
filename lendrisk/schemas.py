"""Column names and explicit schemas for all input and intermediate tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOURCE = "source_flag"
ID = "id"
LABEL = "serious_dlq_2yrs"
UTILIZATION = "revolving_utilization"
AGE = "age"
DEBT_RATIO = "debt_ratio"
INCOME = "monthly_income"
DEPENDENTS = "num_dependents"
LATE_COUNTS = ("times_30_59_days_late", "times_60_89_days_late", "times_90_days_late")
LATE_CODE_FLAG = "late_payment_code_artifact"
PAYMENT_RATIO = "payment_to_income_ratio"
PRIOR_DELINQUENCY = "prior_delinquency_count"
BUCKET = "revolving_utilization_bucket"
BUCKET_ORDINAL = "revolving_utilization_bucket_ord"
SCORE = "default_proba"
TIER = "risk_tier"
MODEL_NAME = "model_name"

# The labelled and unlabelled files reuse the same ids, so borrowers need a composite key.
KEY = (SOURCE, ID)
# The same key, reordered for joins and grouping. Spark sorts much faster with a high-cardinality column first.
JOIN_KEY = [ID, SOURCE]
TRAIN, TEST = SOURCES = ("train", "test")
BASELINE, MAIN = MODEL_NAMES = ("baseline", "main")

# Maps source CSV headers to canonical column names.
RAW_HEADERS = {
    "Id": "id",
    "index": "id",
    "Unnamed: 0": "id",
    "SeriousDlqin2yrs": "serious_dlq_2yrs",
    "RevolvingUtilizationOfUnsecuredLines": "revolving_utilization",
    "NumberOfTime30-59DaysPastDueNotWorse": "times_30_59_days_late",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "monthly_income",
    "NumberOfOpenCreditLinesAndLoans": "num_open_credit_lines",
    "NumberOfTimes90DaysLate": "times_90_days_late",
    "NumberRealEstateLoansOrLines": "num_real_estate_loans",
    "NumberOfTime60-89DaysPastDueNotWorse": "times_60_89_days_late",
    "NumberOfDependents": "num_dependents",
}

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIME = TimestampType()


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTES = {
    "revolving_utilization": _DOUBLE,
    "age": _INT,
    "times_30_59_days_late": _INT,
    "debt_ratio": _DOUBLE,
    "monthly_income": _DOUBLE,
    "num_open_credit_lines": _INT,
    "times_90_days_late": _INT,
    "num_real_estate_loans": _INT,
    "times_60_89_days_late": _INT,
    "num_dependents": _DOUBLE,
}
_RECORD = {LABEL: _INT, **_ATTRIBUTES}
_COMBINED = {ID: _LONG, **_RECORD, SOURCE: _STRING}
# Age and late-payment counts become doubles because cleaning imputes medians, which can be fractional.
_BORROWERS = {
    **_COMBINED,
    **dict.fromkeys((AGE, *LATE_COUNTS), _DOUBLE),
    LATE_CODE_FLAG: _INT,
    PAYMENT_RATIO: _DOUBLE,
    PRIOR_DELINQUENCY: _DOUBLE,
    BUCKET: _STRING,
}

ATTRIBUTES = tuple(_ATTRIBUTES)
MODEL_FEATURES = (
    *ATTRIBUTES,
    LATE_CODE_FLAG,
    PAYMENT_RATIO,
    PRIOR_DELINQUENCY,
    BUCKET_ORDINAL,
)

RECORD = _build_schema(_RECORD)
RAW = _build_schema({ID: _LONG, **_RECORD})
COMBINED = _build_schema(_COMBINED)
BORROWERS = _build_schema(_BORROWERS)
SCORED = _build_schema({**_BORROWERS, SCORE: _DOUBLE, TIER: _STRING})
SCORED_PORTFOLIO = _build_schema({**_COMBINED, SCORE: _DOUBLE})
INTAKE_LINES = _build_schema(
    {"file_id": _LONG, "line_no": _LONG, SOURCE: _STRING, "line_text": _STRING}
)
BORROWER_UPDATES = _build_schema(
    {
        "update_id": _LONG,
        SOURCE: _STRING,
        ID: _LONG,
        "updated_at": _TIME,
        "received_at": _TIME,
        **_RECORD,
    }
)
SCORE_LOG = _build_schema(
    {
        "score_id": _LONG,
        SOURCE: _STRING,
        ID: _LONG,
        MODEL_NAME: _STRING,
        SCORE: _DOUBLE,
        "scored_at": _TIME,
        "received_at": _TIME,
        "error_text": _STRING,
    }
)
OUTREACH_OPTIONS = _build_schema(
    {
        "option_id": _LONG,
        "intervention_type": _STRING,
        "channel": _STRING,
        "cost_per_attempt": _DOUBLE,
        "attempts": _INT,
        "contact_fraction": _DOUBLE,
        "success_rate": _DOUBLE,
        "notes": _STRING,
    }
)
