"""Parse incoming CSV lines into typed borrower records, with a rejection reason for each invalid line.

Input files have no quoting, and every file has its own header, so Spark's CSV reader cannot load them with
one schema. Each header is reduced to the positions of the known columns and joined to the file's lines.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendrisk.functions.sql_text import case_when, literal
from lendrisk.operators.joins import BROADCAST_ROWS, join_lookup
from lendrisk.schemas import ID, RAW, RAW_HEADERS, RECORD, SOURCE

# Patterns that a field must fully match to be parsed as an id or as each numeric type.
ID_FORMAT = r"[0-9]{1,18}"
_NUMBER_FORMATS = {
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?",
}
_SPLIT_FIELDS_SQL = r"split(if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text), ',')"
# Avoid lower() for ASCII names, because its first call spends seconds loading Unicode tables.
_LOWER_CASE_SQL = f"if(octet_length(name) = length(name), translate(name, '{ascii_uppercase}', '{ascii_lowercase}'), lower(name))"


def canonical_name(raw: str) -> str:
    """Map a raw header to its column name. Unlisted headers are lower-cased, with hyphens replaced by underscores."""
    name = raw.strip(" ")
    return RAW_HEADERS.get(name, name.lower().replace("-", "_"))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's raw and canonical column names. The first column is the id regardless of its name."""
    renames = (
        (f"name = {literal(raw)}", literal(name)) for raw, name in RAW_HEADERS.items()
    )
    canonical_sql = case_when(
        [("place = 0", literal(ID)), *renames], f"replace({_LOWER_CASE_SQL}, '-', '_')"
    )
    raw_df = lines_df.filter("line_no = 1").selectExpr(
        "file_id", f"transform({_SPLIT_FIELDS_SQL}, name -> trim(name)) AS raw_name"
    )
    return raw_df.selectExpr(
        "*", f"transform(raw_name, (name, place) -> {canonical_sql}) AS column_name"
    )


def header_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per header field, with its canonical column name and whether it is in the schema."""
    fields_df = _parse_headers(lines_df).selectExpr(
        "file_id", "posexplode(arrays_zip(raw_name, column_name)) AS (place, field)"
    )
    flattened_df = fields_df.selectExpr(
        "file_id", "place + 1 AS field_no", "field.raw_name", "field.column_name"
    )
    return flattened_df.withColumn("is_known", col("column_name").isin(RAW.names))


def parse_lines(
    lines_df: DataFrame, broadcast_files: int = BROADCAST_ROWS
) -> DataFrame:
    """Parse each line into typed values or a rejection ``reason``, skipping headers and blank lines."""
    layouts_df = _parse_headers(lines_df).selectExpr(
        "file_id",
        "size(column_name) AS field_count",
        *(
            f"int(array_position(column_name, '{name}')) - 1 AS at_{name}"
            for name in RECORD.names
        ),
    )
    data_lines_df = lines_df.filter(r"line_no != 1 AND line_text NOT IN ('', '\r')")
    fields_df = (
        join_lookup(data_lines_df, layouts_df, ["file_id"], "line_no", broadcast_files)
        .selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS fields")
        .selectExpr(
            "*",
            f"trim(fields[0]) AS {ID}",
            *(f"trim(get(fields, at_{name})) AS {name}" for name in RECORD.names),
        )
    )
    invalid_positions_sql = ", ".join(
        rf"if({field.name} NOT IN ('', 'NA') AND {field.name} NOT RLIKE "
        rf"r'\A{_NUMBER_FORMATS[field.dataType.simpleString()]}\z', at_{field.name}, NULL)"
        for field in RECORD
    )
    reason_sql = rf"""CASE WHEN field_count IS NULL THEN 'no_header'
                       WHEN size(fields) != field_count THEN 'field_count'
                       WHEN {ID} NOT RLIKE r'\A{ID_FORMAT}\z' THEN 'bad_id'
                       WHEN first_fault IS NOT NULL THEN 'bad_number' END"""
    # Exploding a one-element array blocks predicate pushdown. Otherwise a later filter on the reason
    # would be pushed below the split and split the line again for every field.
    validated_df = (
        fields_df.selectExpr("*", f"least({invalid_positions_sql}) AS first_fault")
        .selectExpr("*", f"{reason_sql} AS verdict")
        .selectExpr("*", "explode_outer(array(verdict)) AS reason")
    )
    bad_column_cases = " ".join(
        f"WHEN at_{name} THEN '{name}'" for name in RECORD.names
    )
    return validated_df.selectExpr(
        "file_id",
        "line_no",
        SOURCE,
        *(
            f"CAST(if(reason IS NULL AND {field.name} NOT IN ('', 'NA'), {field.name}, NULL) "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in RAW
        ),
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "reason",
        f"if(reason = 'bad_number', CASE first_fault {bad_column_cases} END, NULL) AS bad_column",
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select(
        "file_id", "line_no", SOURCE, *RAW.names
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line_text", "reason", "bad_column"
    )
