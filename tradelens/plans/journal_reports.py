"""Queries over the typed journal and its features, each a function of
(spark, tables_dir) returning a DataFrame keyed by the journal line key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens import config
from tradelens.operators import chunked_sequence, cleaning, labels, post_trade, sequence
from tradelens.plans.features import TRADE_COLUMNS, feature_table_of, typed_journal_of
from tradelens.sources.journal import LINE_KEY, load_journal
from tradelens.sources.workspace import new_work_dir

KEY = LINE_KEY


def typed_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned journal table: repeated deliveries dropped, every cell typed into one schema."""
    typed, table = typed_journal_of(spark, tables_dir), new_work_dir(spark, "typed_journal")
    typed.write.parquet(table)
    return spark.read.schema(typed.schema).parquet(table)


def timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and close text parsed into timestamps and dates."""
    df = cleaning.parse_times(load_journal(spark, tables_dir))
    return df.select(*KEY, "open_time", "open_date", "close_time", "close_date")


def numeric_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine price and money cells as doubles, a comma read as a decimal point."""
    return cleaning.parse_money(load_journal(spark, tables_dir)).select(*KEY, *config.MONEY_COLUMNS)


def label_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict label parsing: boolean tokens and plain numbers only."""
    return cleaning.coerce_labels(load_journal(spark, tables_dir), yes_no=False).select(*KEY, *config.LABELS)


def label_coerce_yes_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default label parsing: boolean and yes/no tokens, plain numbers."""
    return cleaning.coerce_labels(load_journal(spark, tables_dir), yes_no=True).select(*KEY, *config.LABELS)


def label_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each label came from: the supplied source normalised, or 'manual'."""
    df = cleaning.label_provenance(cleaning.coerce_labels(load_journal(spark, tables_dir)))
    return df.select(*KEY, *config.LABEL_SOURCES)


def session_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session of each trade from its open hour, else the trader's own value."""
    df = cleaning.assign_sessions(cleaning.parse_times(load_journal(spark, tables_dir)))
    return df.select(*KEY, "session")


def review_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and long review joined into one text."""
    df = cleaning.combine_reviews(load_journal(spark, tables_dir))
    return df.select(*KEY, "short_review", "long_review", "combined_review")


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text normalised for rule matching."""
    return labels.add_norm_review(typed_journal_of(spark, tables_dir)).select(*KEY, "norm_review")


def rule_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of the default text rules per rule label (1.0 or null)."""
    df = labels.add_rule_matches(labels.add_norm_review(typed_journal_of(spark, tables_dir)))
    return df.select(*KEY, *[f"{label}_rule" for label in config.RULE_LABELS])


def rule_filled_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.fill_from_rules(typed_journal_of(spark, tables_dir))


def rule_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 labels and sources after filling missing rule labels from the text."""
    return rule_filled_journal(spark, tables_dir).select(*KEY, *config.LABELS, *config.LABEL_SOURCES)


def label_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric label copies with the count and mean of the known labels."""
    df = labels.add_label_features(rule_filled_journal(spark, tables_dir))
    return df.select(
        *KEY, *config.LABEL_FEATURES, "behavior_label_available_count", "behavior_label_mean"
    )


def rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader and rule label: missing before, filled by rules, still missing."""
    return labels.rule_summary(rule_filled_journal(spark, tables_dir))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trader and label after rule filling: known, ones, zeros, missing, coverage."""
    return labels.label_coverage(rule_filled_journal(spark, tables_dir))


def review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters written in both reviews, untrimmed, null as 0."""
    df = load_journal(spark, tables_dir)
    length = F.length(F.coalesce(F.col("short_review"), F.lit(""))) + F.length(
        F.coalesce(F.col("long_review"), F.lit(""))
    )
    return df.select(*KEY, length.cast("int").alias("review_length"))


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed journal without reviews and labels, which no sequence feature needs."""
    return typed_journal_of(spark, tables_dir).select(*TRADE_COLUMNS)


def _chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.add_chronological_features(_trades(spark, tables_dir))


SEQUENCE_COLUMNS = [
    "trade_sequence",
    "gap_min",
    "symbol_gap_min",
    "first_trade_of_day",
    "trade_count_today_before_trade",
    "session_trade_count_before_trade",
    "cum_pnl_today_before_trade",
    "result",
    "win_streak",
    "loss_streak",
    "prev_win_streak",
    "prev_loss_streak",
    "prev_trade_lose",
    "risk_change",
    "rolling_winrate_5",
    "rolling_avg_interval_5",
    "rolling_avg_risk_5",
    "risk_vs_rolling_avg",
]

CHRONOLOGICAL_COLUMNS = SEQUENCE_COLUMNS + [
    "duration_min",
    "is_win",
    "is_loss",
    "short_interval_flag",
    "high_frequency_before_flag",
    "prev_loss_streak_scaled",
    "negative_day_flag",
    "behavioral_pressure_score",
]


def chronological_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sequence, streak, rolling and pressure features per trade."""
    return _chronological(spark, tables_dir).select(*KEY, *CHRONOLOGICAL_COLUMNS)


def hot_account_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence features alone, for accounts of any size: no task holds a whole account or day."""
    needed = ["open_time", "open_date", "close_time", "profit", "risk_pct", "symbol", "session"]
    typed = typed_journal_of(spark, tables_dir).select(*KEY, *needed)
    return chunked_sequence.add_sequence_in_chunks(typed).select(*KEY, *SEQUENCE_COLUMNS)


def unreadable_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every journal cell whose text could not be read and counts as missing."""
    return cleaning.unreadable_cells(load_journal(spark, tables_dir))


def trade_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade's position in its trader's time order."""
    df = sequence.add_sequence_features(_trades(spark, tables_dir))
    return df.select(*KEY, "trade_sequence")


def trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes since the previous trade that day, overall and per symbol, and the first-trade flag."""
    df = sequence.add_gaps(sequence.with_day_key(typed_journal_of(spark, tables_dir)))
    return df.select(*KEY, "gap_min", "symbol_gap_min", "first_trade_of_day")


def day_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades already opened that day, overall and within the session."""
    df = sequence.add_day_counts(_trades(spark, tables_dir))
    return df.select(*KEY, "trade_count_today_before_trade", "session_trade_count_before_trade")


def realized_pnl_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit realised that day before each trade opened."""
    df = sequence.add_realized_pnl_before(_trades(spark, tables_dir))
    return df.select(*KEY, "cum_pnl_today_before_trade")


def streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win and loss run lengths, the previous trade's runs that day and whether it lost."""
    df = sequence.add_sequence_features(_trades(spark, tables_dir))
    return df.select(
        *KEY, "result", "win_streak", "loss_streak", "prev_win_streak", "prev_loss_streak", "prev_trade_lose"
    )


def risk_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk minus the previous trade's risk that day."""
    df = sequence.add_risk_change(_trades(spark, tables_dir))
    return df.select(*KEY, "risk_change")


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate, interval and risk over the five previous trades, and risk against that mean."""
    df = sequence.add_sequence_features(_trades(spark, tables_dir))
    return df.select(
        *KEY, "rolling_winrate_5", "rolling_avg_interval_5", "rolling_avg_risk_5", "risk_vs_rolling_avg"
    )


def trade_outcome_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration in minutes and the win / loss / draw outcome."""
    df = sequence.add_outcome_duration(typed_journal_of(spark, tables_dir))
    return df.select(*KEY, "duration_min", "is_win", "is_loss", "result")


def pressure_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural pressure components and score per trade."""
    return _chronological(spark, tables_dir).select(
        *KEY,
        "short_interval_flag",
        "high_frequency_before_flag",
        "prev_loss_streak_scaled",
        "negative_day_flag",
        "behavioral_pressure_score",
    )


def top_pressure_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trader's five trades opened under the most behavioural pressure."""
    df = _chronological(spark, tables_dir)
    w = Window.partitionBy("trader_id").orderBy(F.desc("behavioral_pressure_score"), F.asc("trade_sequence"))
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 5)
        .select("trader_id", "rank", "source_file", "source_row", "trade_sequence", "behavioral_pressure_score")
    )


def move_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and captured moves, exit distances and the manual-close flag."""
    df = post_trade.add_move_capture(typed_journal_of(spark, tables_dir))
    return df.select(
        *KEY,
        "planned_move",
        "captured_move",
        "captured_ratio",
        "tp_distance_abs",
        "sl_distance_abs",
        "close_to_tp",
        "close_to_sl",
        "manual_close_flag",
        "distance_to_tp_ratio",
    )


def risk_size_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk above the trader's upper quartile or below the lower quartile."""
    df = typed_journal_of(spark, tables_dir)
    df = post_trade.add_risk_and_exit_flags(
        post_trade.add_move_capture(sequence.add_outcome_duration(df))
    )
    return df.select(*KEY, "oversized_risk_flag", "undersized_risk_flag")


def premature_exit_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning trades closed by hand early with a small captured share."""
    df = typed_journal_of(spark, tables_dir)
    df = post_trade.add_risk_and_exit_flags(
        post_trade.add_move_capture(sequence.add_outcome_duration(df))
    )
    return df.select(*KEY, "premature_exit_flag")


def post_trade_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low realised R, sudden risk increase and rapid re-entry flags."""
    df = post_trade.add_post_trade_flags(_chronological(spark, tables_dir))
    return df.select(*KEY, "poor_rr_flag", "risk_jump_flag", "rapid_reentry_flag")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-trade feature of the batch job."""
    return feature_table_of(spark, tables_dir)
