"""Typing raw journal lines into one declared schema.

Each step is a narrow projection (no shuffle): timestamps, money cells,
labels and their provenance, sessions and reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import config
from tradelens.functions import parsing as P
from tradelens.sources.journal import LINE_KEY

TYPED_COLUMNS = (
    LINE_KEY
    + [
        "symbol",
        "side",
        "open_time",
        "open_date",
        "close_time",
        "close_date",
    ]
    + config.MONEY_COLUMNS
    + ["session", "short_review", "long_review", "combined_review"]
    + config.LABELS
    + config.LABEL_SOURCES
)


def parse_times(df: DataFrame) -> DataFrame:
    """open_time / close_time as TIMESTAMP_NTZ and their calendar dates."""
    return df.withColumns(
        {
            "open_time": P.parse_timestamp(F.col("open_time")),
            "close_time": P.parse_timestamp(F.col("close_time")),
        }
    ).withColumns({"open_date": F.to_date("open_time"), "close_date": F.to_date("close_time")})


def parse_money(df: DataFrame, comma_as_point: bool = True) -> DataFrame:
    """The nine price and money cells as doubles."""
    return df.withColumns({c: P.parse_decimal(F.col(c), comma_as_point) for c in config.MONEY_COLUMNS})


def coerce_labels(df: DataFrame, yes_no: bool = True) -> DataFrame:
    """The 14 label cells as 1.0 / 0.0 / numbers / null."""
    return df.withColumns({c: P.coerce_label(F.col(c), yes_no) for c in config.LABELS})


def label_provenance(df: DataFrame) -> DataFrame:
    """<label>_source for the 14 labels, after the labels are coerced."""
    return df.withColumns(
        {f"{c}_source": P.label_source(F.col(f"{c}_source"), F.col(c)) for c in config.LABELS}
    )


def assign_sessions(df: DataFrame) -> DataFrame:
    """Session from the parsed open time (needs open_time and open_date typed)."""
    return df.withColumn("session", P.assign_session(F.col("open_time"), F.col("open_date"), F.col("session")))


def combine_reviews(df: DataFrame) -> DataFrame:
    """Null reviews become '' and the combined review is added."""
    return df.withColumns(
        {
            "short_review": F.coalesce(F.col("short_review"), F.lit("")),
            "long_review": F.coalesce(F.col("long_review"), F.lit("")),
        }
    ).withColumn("combined_review", P.combine_reviews(F.col("short_review"), F.col("long_review")))


def type_journal(raw: DataFrame, yes_no_labels: bool = True) -> DataFrame:
    """Typed journal from deduplicated raw lines: one row per line, the declared typed columns."""
    df = parse_times(raw)
    df = parse_money(df)
    df = coerce_labels(df, yes_no_labels)
    df = label_provenance(df)
    df = assign_sessions(df)
    df = combine_reviews(df)
    return df.select(*TYPED_COLUMNS)


def unreadable_cells(raw: DataFrame, yes_no_labels: bool = True) -> DataFrame:
    """One row per cell of deduplicated raw lines that holds text but gives no value.

    Covers the times, the money cells and the labels. ``raw_text`` is the cell exactly as
    typed. Together with the typed journal this accounts for every cell that is not blank.
    """
    readers = {
        **{c: P.parse_timestamp(F.col(c)) for c in ("open_time", "close_time")},
        **{c: P.parse_decimal(F.col(c)) for c in config.MONEY_COLUMNS},
        **{c: P.coerce_label(F.col(c), yes_no_labels) for c in config.LABELS},
    }
    cells = [
        F.when(
            (P.unicode_strip(F.col(c)) != "") & value.isNull(),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")),
        )
        for c, value in readers.items()
    ]
    return raw.select(*LINE_KEY, F.inline(F.array_compact(F.array(*cells))))
