"""Read and write table extracts as UTF-8 CSV with a header and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from fundlake.schema import Field, TableSpec
from fundlake.sources.tables import conform_to_schema

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_STRICT_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_delimited(
    df: DataFrame, spec: TableSpec, path: str, rows_per_file: int = 500_000
) -> None:
    """Export a table as CSV to a new directory.

    Values may contain line breaks, so the files are not splittable; limiting the rows per file
    keeps the export readable in parallel.
    """
    writer = conform_to_schema(df, spec).write.options(**_CSV_OPTIONS)
    writer.options(lineSep="\n", maxRecordsPerFile=rows_per_file, quoteAll=True).csv(
        path
    )


def read_delimited(
    spark: SparkSession, spec: TableSpec, path: str, line_end: str = "\n"
) -> DataFrame:
    """Read a CSV export using its declared schema.

    Empty strings are read as null. A mismatched header or malformed value fails the action that
    reads its column. ``line_end`` is explicit because auto-detection would also normalise the
    line breaks inside values.
    """
    # Spark's built-in decimal parser ignores commas, and would read "1,5" as 15.
    decimal_fields = [
        field for field in spec.fields if field.type.startswith("decimal")
    ]
    schema = ", ".join(
        f"`{f.name}` {'string' if f in decimal_fields else f.type}" for f in spec.fields
    )
    df = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, lineSep=line_end
    ).csv(path, schema)
    return df.withColumns(
        {field.name: _parse_decimal_strict(field) for field in decimal_fields}
    )


def _parse_decimal_strict(field: Field) -> Column:
    error_message = format_string(
        f"{field.name} must be a {field.type}, not '%s'", field.name
    )
    parsed_value = coalesce(
        col(field.name).try_cast(field.type), raise_error(error_message)
    )
    return when(isnotnull(field.name), parsed_value)
