"""What is at stake when a trade is opened, and what habits have cost.

Open positions are counted without comparing trades with each other: every trade adds itself
when it opens and takes itself away when it closes, and the running totals just before another
trade's opening say what is open then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import config
from tradelens.operators.running import add_totals_before
from tradelens.sources.journal import LINE_KEY

#: Flags and labels whose cost is reported.
BEHAVIOURS = [
    "short_interval_flag", "high_frequency_before_flag", "negative_day_flag", "prev_trade_lose",
    "oversized_risk_flag", "undersized_risk_flag", "risk_jump_flag", *config.LABELS,
]


def open_exposure(typed: DataFrame) -> DataFrame:
    """Per trade: the trader's other positions open at that moment, those in its symbol, and their summed risk.

    A position is open from just after its opening up to and including the instant it closes.
    Trades without both times, or that close before they open, are never open for others; a trade
    without an open time sees none. Unknown risk counts as 0.
    """
    lasts = F.col("close_time") >= F.col("open_time")
    risk = F.coalesce("risk_pct", F.lit(0.0))

    def event(time: str, kind: int, sign: int):
        return F.struct(
            F.col(time).alias("time"), F.lit(kind).alias("kind"), F.lit(sign).alias("positions"), (risk * sign).alias("risk")
        )

    # At equal instants the look at what is open comes first, then openings and closings.
    events = F.array(event("open_time", 0, 0), F.when(lasts, event("open_time", 1, 1)), F.when(lasts, event("close_time", 1, -1)))
    df = typed.select(*LINE_KEY, "symbol", F.explode(F.array_compact(events)).alias("event")).select(*LINE_KEY, "symbol", "event.*")
    order = [F.col("time"), F.col("kind")]
    df = add_totals_before(
        df, ["trader_id"], order, {"open_positions": F.col("positions"), "open_risk_pct": F.col("risk")}
    )
    df = add_totals_before(df, ["trader_id", "symbol"], order, {"open_same_symbol": F.col("positions")})
    seen = F.col("time").isNotNull() & (F.col("open_positions") > 0)
    return df.where("kind = 0").select(
        *LINE_KEY,
        F.when(seen, F.col("open_positions")).otherwise(0).cast("int").alias("open_positions"),
        F.when(seen & F.col("symbol").isNotNull(), F.col("open_same_symbol")).otherwise(0).cast("int").alias("open_same_symbol"),
        F.when(seen, F.col("open_risk_pct")).otherwise(0.0).alias("open_risk_pct"),
    )


def behaviour_cost(features: DataFrame) -> DataFrame:
    """Per trader and behaviour: results of the trades that show it (1) against those that don't (0).

    Trades with an unknown profit are left out; an unknown or other value counts on neither side.
    Means and shares of no trades are null.
    """
    shown = F.array(*[F.struct(F.lit(b).alias("behaviour"), F.col(b).cast("double").alias("shows")) for b in BEHAVIOURS])
    df = features.where(F.col("profit").isNotNull()).select("trader_id", "profit", F.inline(shown))
    with_it, without = F.col("shows") == 1, F.col("shows") == 0
    won = (F.col("profit") > 0).cast("double")
    return df.groupBy("trader_id", "behaviour").agg(
        F.count_if(with_it).alias("trades_with"),
        F.count_if(without).alias("trades_without"),
        F.coalesce(F.sum(F.when(with_it, F.col("profit"))), F.lit(0.0)).alias("total_profit_with"),
        F.avg(F.when(with_it, F.col("profit"))).alias("mean_profit_with"),
        F.avg(F.when(without, F.col("profit"))).alias("mean_profit_without"),
        F.avg(F.when(with_it, won)).alias("win_rate_with"),
        F.avg(F.when(without, won)).alias("win_rate_without"),
    )
