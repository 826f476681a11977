"""Reading and writing the stored tables (parquet by default, CSV on request)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.sources.schemas import TABLE_SCHEMAS

#: Rows in one CSV file. Fields may hold line breaks, so one task reads a file whole.
CSV_ROWS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, cast to its declared schema when it has one.

    Casting is a no-op projection when the file already carries the declared
    types, so Catalyst still prunes columns and pushes filters to the scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            if df.schema[field.name].dataType == field.dataType:
                cols.append(F.col(field.name))
            else:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write headered CSV: empty field for null, quotes where needed.

    An empty string is written as a quoted empty field ("") so that it reads
    back as an empty string, not as null.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        # The writer trims values by default, which would change names with
        # leading or trailing spaces.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", CSV_ROWS)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headered CSV with a declared schema; never infers types."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("emptyValue", "")
        # No field holds this character, so a quoted empty field stays a text.
        .option("nullValue", "\u0000")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
