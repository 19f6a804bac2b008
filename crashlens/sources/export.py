"""CSV exports with a UTF-8 byte-order mark, as spreadsheet users expect.

The mark is written by prefixing the first column name with U+FEFF; Spark's
CSV reader strips it again on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "\ufeff"


def with_bom_header(df: DataFrame) -> DataFrame:
    first, *rest = df.columns
    return df.withColumnRenamed(first, BOM + first) if first else df


def write_csv(df: DataFrame, path: str, single_file: bool) -> None:
    """Headed UTF-8 CSV with a BOM at a new path.

    Text is written exactly, leading and trailing spaces included (Spark's
    writer trims them by default, which would merge '10X' and '10X ').  Quotes are
    doubled; an empty field is NULL, a quoted empty one an empty text.

    ``single_file`` writes one part file and is meant for small report tables;
    selections and other large outputs are written in parallel, one headed part
    file per task.
    """
    out = with_bom_header(df)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a declared schema, value for value (the BOM is stripped)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("multiLine", "true")  # line breaks inside quoted text
        .option("nullValue", "\u0000")  # never in a field, so a quoted empty text stays one
        .csv(path)
    )
