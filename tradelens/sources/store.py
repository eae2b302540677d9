"""The scored store: an append-only Parquet table of scoring runs.

Each stored row keeps a few typed columns and the whole scored trade as a JSON
object of strings. Writes never modify files in place: an append adds files,
a replacement writes a complete new snapshot folder and then adds a newer
pointer to it, so readers see either the old or the new store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens import config
from tradelens.functions.parsing import DECIMAL_PATTERN, time_text
from tradelens.sources.snapshots import current_snapshot, read_table, write_snapshot

STORE_COLUMNS = [
    "id",
    "trader_id",
    "trade_id",
    "symbol",
    "open_time",
    "close_time",
    "side",
    "profit",
    "session",
    "anomaly_score",
    "anomaly_label",
    "model_version",
    "created_at",
    "raw_json",
]

TYPED_FIELDS_DOUBLE = [
    "behavioral_pressure_score",
    "gap_min",
    "prev_loss_streak",
    "loss_streak",
    "negative_day_flag",
    "rapid_reentry_flag",
    "risk_jump_flag",
]

LOADED_COLUMNS = [
    "id",
    "trader_id",
    "trade_id",
    "model_version",
    "anomaly_score",
    "anomaly_label",
    "created_at",
    "open_time",
    "close_time",
    "fields",
    *TYPED_FIELDS_DOUBLE,
    "trade_sequence",
    "first_trade_of_day",
]

_FIELDS_TYPE = T.MapType(T.StringType(), T.StringType())


def field_number(fields: Column, key: str) -> Column:
    """A JSON field as a double: plain decimals only, so 'nan', text and absent keys are null."""
    text = F.trim(fields.getItem(key))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def stored_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ; 'NaT' and anything else null."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        text.try_cast("timestamp_ntz"),
    )


def iso_time(text: Column) -> Column:
    """ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' text as TIMESTAMP_NTZ."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?$"), text.try_cast("timestamp_ntz")
    )


def load_store(store: DataFrame) -> DataFrame:
    """Typed store rows; rows whose raw_json is null or not a JSON object are dropped."""
    fields = F.from_json(F.col("raw_json"), _FIELDS_TYPE)
    df = store.withColumn("fields", fields).where(F.col("fields").isNotNull())
    seq = field_number(F.col("fields"), "trade_sequence")
    first = F.col("fields").getItem("first_trade_of_day")
    return df.select(
        "id",
        "trader_id",
        "trade_id",
        "model_version",
        "anomaly_score",
        "anomaly_label",
        iso_time(F.col("created_at")).alias("created_at"),
        stored_time(F.col("open_time")).alias("open_time"),
        stored_time(F.col("close_time")).alias("close_time"),
        "fields",
        *[field_number(F.col("fields"), k).alias(k) for k in TYPED_FIELDS_DOUBLE],
        F.when(seq == F.floor(seq), seq).cast("int").alias("trade_sequence"),
        F.when(first == "True", F.lit(True)).when(first == "False", F.lit(False)).alias("first_trade_of_day"),
        F.col("symbol").alias("__symbol"),
        F.col("side").alias("__side"),
        F.col("session").alias("__session"),
        F.col("profit").alias("__profit"),
        F.col("open_time").alias("__open_text"),
        F.col("close_time").alias("__close_text"),
    )


def latest_scores(loaded: DataFrame) -> DataFrame:
    """The newest stored row of each (trader_id, trade_id): latest created_at, ties to the larger id.

    A grouped max_by keeps the aggregation partial on the map side.
    """
    cols = [c for c in loaded.columns]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("created_at", "id"))
    return loaded.groupBy("trader_id", "trade_id").agg(best.alias("__row")).select("__row.*")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store folder (the snapshot its pointer names, or a plain Parquet table)."""
    return read_table(spark, path)


def to_store_rows(scored: DataFrame, created_at: str, model_version: str = config.MODEL_VERSION) -> DataFrame:
    """Store records of a scored run (without ids): typed columns plus the whole row as JSON of strings."""
    json_fields = [c for c in scored.columns if not c.startswith("__")]
    as_text = F.to_json(
        F.struct(
            *[
                F.coalesce(_json_text(F.col(c), scored.schema[c].dataType), F.lit("nan")).alias(c)
                for c in json_fields
            ]
        )
    )
    return scored.select(
        F.col("trader_id").cast("string").alias("trader_id"),
        F.col("source_row_id").alias("trade_id"),
        F.col("symbol"),
        F.coalesce(time_text(F.col("open_time")), F.lit("NaT")).alias("open_time"),
        F.coalesce(time_text(F.col("close_time")), F.lit("NaT")).alias("close_time"),
        F.col("side"),
        F.coalesce(F.col("profit"), F.lit(0.0)).alias("profit"),
        F.col("session"),
        F.col("anomaly_score").cast("double"),
        F.col("anomaly_label"),
        F.lit(model_version).alias("model_version"),
        F.lit(created_at).alias("created_at"),
        as_text.alias("raw_json"),
    )


def _json_text(c: Column, dtype: T.DataType) -> Column:
    """A value as the text the store keeps: booleans as True/False, times as ISO-like text."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return time_text(c)
    return c.cast("string")


def run_instant() -> str:
    """One UTC write instant for a whole run, ISO text with microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")


def with_new_ids(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows with unique ids above the largest existing id.

    The offset is one scalar; ids within the run come from
    ``monotonically_increasing_id`` so numbering needs no single-partition sort.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    numbered = new_rows.withColumn("id", (F.lit(int(top) + 1) + F.monotonically_increasing_id()).cast("long"))
    return numbered.select(*STORE_COLUMNS)


def append_run(spark: SparkSession, store_path: str, scored: DataFrame, model_version: str = config.MODEL_VERSION) -> None:
    """Append a scored run to the store; existing rows are never rewritten."""
    existing = read_store(spark, store_path)
    rows = with_new_ids(existing, to_store_rows(scored, run_instant(), model_version))
    rows.write.mode("append").parquet(current_snapshot(spark, store_path))


def init_store(spark: SparkSession, store_path: str, rows: DataFrame) -> None:
    """Create a store at ``store_path`` holding ``rows`` (store columns) as its first snapshot."""
    write_snapshot(spark, store_path, rows.select(*STORE_COLUMNS))


def replace_traders(
    spark: SparkSession, store_path: str, scored: DataFrame, model_version: str = config.MODEL_VERSION
) -> None:
    """Replace the stored rows of the run's traders: write a full new snapshot, then switch the pointer.

    Rows of other traders (legacy rows included) are copied unchanged.
    """
    existing = read_store(spark, store_path)
    run_traders = scored.select(F.col("trader_id").cast("string").alias("trader_id")).distinct()
    kept = existing.join(run_traders, "trader_id", "left_anti").select(*STORE_COLUMNS)
    rows = with_new_ids(existing, to_store_rows(scored, run_instant(), model_version))
    write_snapshot(spark, store_path, kept.unionByName(rows))
