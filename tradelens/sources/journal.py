"""Reading raw journal lines.

A converted workbook line arrives with every journal cell as text. The reader
declares that schema instead of inferring it, fails early when a journal column
is missing, and drops repeated deliveries of the same sheet line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import config

LINE_KEY = ["trader_id", "source_file", "source_row"]

RAW_JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("trader_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_row", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in config.JOURNAL_COLUMNS]
    + [T.StructField(c, T.StringType(), True) for c in config.LABEL_SOURCES]
)

REQUIRED_COLUMNS = ["trader_id", "source_file", "source_row"] + config.JOURNAL_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail with a clear message when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def conform_raw_journal(df: DataFrame) -> DataFrame:
    """Project raw lines onto the declared all-text schema.

    Absent provenance columns are added as null (they are optional); an absent
    journal column is an error.
    """
    check_columns(df, REQUIRED_COLUMNS, "journal lines")
    cols = []
    for field in RAW_JOURNAL_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_journal_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read raw journal lines with the declared all-text schema.

    The files' own column names are only looked at to report missing ones.
    """
    check_columns(spark.read.parquet(path), REQUIRED_COLUMNS, "journal lines")
    return spark.read.schema(RAW_JOURNAL_SCHEMA).parquet(path)


def drop_repeated_deliveries(df: DataFrame) -> DataFrame:
    """Keep one copy of each sheet line; copies are equal in every column.

    Deduplicating on the full line key keeps the aggregation partial on the map
    side, so only distinct lines cross the shuffle.
    """
    return df.dropDuplicates(LINE_KEY)


def load_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw journal lines of a tables folder, repeated deliveries counted once."""
    return drop_repeated_deliveries(read_journal_rows(spark, table_path(tables_dir, "journal_rows")))
