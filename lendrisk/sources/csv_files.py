"""CSV I/O for intermediate stage files and the two raw borrower files."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, lit
from pyspark.sql.types import StringType, StructField, StructType

from lendrisk.operators.intake import canonical_name
from lendrisk.schemas import ID, RAW

# Escape quotes by doubling them for spreadsheet compatibility, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RAW_CSV_OPTIONS = {
    "nullValue": "NA",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, one file per task."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header using an explicit schema. Fails on a header mismatch or a malformed row."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(path)
    )


def read_raw_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw borrower file, or a directory of files with the same header, into the raw schema.

    The first column is the id regardless of its name. The others may be in any order. Unknown columns are
    ignored; missing columns, ``NA`` and empty values are read as null. The read fails on a malformed row
    or a file with a different header.
    """
    lines = spark.read.text(path).filter("value != ''")
    (header,) = lines.first() or (ID,)
    names = [ID, *map(canonical_name, next(csv.reader([header]))[1:])]
    fields = [
        (
            RAW[name]
            if name in RAW.names and name not in names[:index]
            else StructField(f"_unused{index}", StringType())
        )
        for index, name in enumerate(names)
    ]
    parsed = from_csv("value", StructType(fields).toDDL(), _RAW_CSV_OPTIONS)
    records = lines.filter(col("value") != header).select(inline(array(parsed)))
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in RAW
        if field.name not in names
    }
    return records.withColumns(missing_columns).select(*RAW.names)
