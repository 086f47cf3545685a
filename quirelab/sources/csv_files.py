"""Read and write CSV files with a header (RFC 4180) that round-trip losslessly.

Null is written as an empty field and the empty string as ``""``. Leading and trailing spaces, quotes,
backslashes and line breaks are preserved, and arrays are serialized as JSON.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quirelab.sources.tables import SCHEMAS, read_table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which drops NUL characters from values that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is set to something else. The sentinel uses
# Unicode noncharacters, which should not occur in real text.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    serialized = df.withColumns({name: F.to_json(name) for name in array_cols})
    serialized.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in ``schema`` by name from a CSV file or a directory of files with the same header.

    A missing column raises ``ValueError`` immediately. A mismatched header or a value of the wrong type fails
    the read instead of producing nulls.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    first_line = "".join(spark.read.text(path, lineSep="\n").first() or "")
    header = next(csv.reader([first_line]))
    missing_cols = [name for name in expected_schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing_cols)}")

    array_types = {
        field.name: field.dataType
        for field in expected_schema
        if isinstance(field.dataType, ArrayType)
    }
    scalar_types = {
        field.name: field.dataType
        for field in expected_schema
        if field.name not in array_types
    }
    csv_schema = StructType(
        [StructField(name, scalar_types.get(name, StringType())) for name in header]
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, lineSep="\r\n" if first_line.endswith("\r") else "\n"
    )
    df = reader.csv(
        path,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        enforceSchema=False,
    )
    parsed_arrays = {
        name: F.from_json(name, dtype, {"mode": "FAILFAST"})
        for name, dtype in array_types.items()
    }
    return df.withColumns(parsed_arrays).select(*expected_schema.names)


def read_export(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    csv_path: str | None,
    out_dir: str,
) -> DataFrame:
    """Read a manually edited input table from its CSV export.

    Without ``csv_path``, the table is first exported to ``out_dir``, so the run keeps a snapshot of its
    input that can be corrected and passed to the next run.
    """
    if csv_path is None:
        csv_path = f"{out_dir}/{table_name}_csv"
        write_csv(read_table(spark, data_dir, table_name), csv_path)
    return read_csv(spark, csv_path, SCHEMAS[table_name])
