"""Model inputs per trader: named feature sets, median imputation, standard
scaling and one-hot encoding, all fitted on a chosen set of each trader's rows.

Statistics are grouped aggregates keyed by trader (partial aggregation on the
map side); the per-row transform is a join back on trader_id followed by
native array expressions. Statistics are written before they are joined back, so
that Spark can split a very large account's rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import config
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.workspace import cut_lineage

KEY = ["trader_id", "source_file", "source_row"]


def _safe(name: str) -> str:
    return name.replace(".", "_")


def numeric_stats(df: DataFrame, features: list[str], fit_col: str | None = None) -> DataFrame:
    """Per trader: median, mean and population deviation of each median-filled feature over fit rows.

    A feature with no value among the fit rows gets a null median and is dropped
    by the transform.
    """
    fit = F.col(fit_col) if fit_col else F.lit(True)
    rows = df.where(fit) if fit_col else df
    medians = cut_lineage(
        exact_quantiles(
            rows,
            ["trader_id"],
            {f: F.col(f) for f in features},
            {f"med__{_safe(f)}": (f, 0.5) for f in features},
        )
    )
    filled = rows.select("trader_id", *features).join(medians, "trader_id")
    moments = filled.groupBy("trader_id").agg(
        *[
            agg
            for f in features
            for agg in (
                F.avg(F.coalesce(F.col(f).cast("double"), F.col(f"med__{_safe(f)}"))).alias(f"mean__{_safe(f)}"),
                F.stddev_pop(F.coalesce(F.col(f).cast("double"), F.col(f"med__{_safe(f)}"))).alias(
                    f"std__{_safe(f)}"
                ),
            )
        ]
    )
    return cut_lineage(medians.join(moments, "trader_id"))


def category_stats(df: DataFrame, columns: list[str] | None = None, fit_col: str | None = None) -> DataFrame:
    """Per trader and categorical column: the most frequent value (smallest on ties) and the sorted vocabulary."""
    columns = columns or config.CATEGORICAL_FEATURES
    rows = df.where(F.col(fit_col)) if fit_col else df
    aggs = []
    for c in columns:
        aggs.append(F.mode(F.col(c), deterministic=True).alias(f"mode__{c}"))
        aggs.append(F.array_sort(F.collect_set(F.col(c))).alias(f"vocab__{c}"))
    return cut_lineage(rows.groupBy("trader_id").agg(*aggs))


def scaled_values(features: list[str]) -> Column:
    """Imputed, standardised values of the kept features, in order (needs the stats columns)."""
    values = []
    for f in features:
        s = _safe(f)
        med, mean, std = F.col(f"med__{s}"), F.col(f"mean__{s}"), F.col(f"std__{s}")
        filled = F.coalesce(F.col(f).cast("double"), med)
        scaled = F.when(std == 0, F.lit(0.0)).otherwise((filled - mean) / std)
        values.append(F.when(med.isNotNull(), scaled))
    return F.filter(F.array(*values), lambda x: x.isNotNull())


def kept_names(features: list[str]) -> Column:
    """Names of the features that have a value among the fit rows, in order."""
    names = [F.when(F.col(f"med__{_safe(f)}").isNotNull(), F.lit(f)) for f in features]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def _prefixer(prefix: str):
    """A one-argument array lambda that prefixes each element."""
    return lambda v: F.concat(F.lit(prefix), v)


def _indicator(value: Column):
    """A one-argument array lambda giving 1.0 where the element equals ``value``."""
    return lambda v: F.when(v == value, 1.0).otherwise(0.0)


def category_names(columns: list[str] | None = None) -> Column:
    """'<column>=<value>' for every vocabulary entry, column by column (needs the category stats)."""
    columns = columns or config.CATEGORICAL_FEATURES
    parts = [F.transform(F.col(f"vocab__{c}"), _prefixer(f"{c}=")) for c in columns]
    return F.concat(*parts)


def one_hot(columns: list[str] | None = None) -> Column:
    """1.0 at this row's filled category values and 0.0 elsewhere, aligned with ``category_names``."""
    columns = columns or config.CATEGORICAL_FEATURES
    parts = []
    for c in columns:
        value = F.coalesce(F.col(c), F.col(f"mode__{c}"))
        parts.append(F.transform(F.col(f"vocab__{c}"), _indicator(value)))
    return F.concat(*parts)


def with_stats(df: DataFrame, features: list[str], fit_col: str | None = None) -> DataFrame:
    """The rows joined with their trader's numeric and category statistics."""
    stats = numeric_stats(df, features, fit_col).join(category_stats(df, fit_col=fit_col), "trader_id", "full")
    return df.join(stats, "trader_id", "left")


def model_inputs(df_with_stats: DataFrame, feature_sets: dict[str, list[str]]) -> DataFrame:
    """One row per trade and model: ``x`` (scaled numerics then one-hot) and ``names``."""
    cat_names = category_names()
    encoded = one_hot()
    per_model = F.array(
        *[
            F.struct(
                F.lit(model).alias("model"),
                F.concat(kept_names(features), cat_names).alias("names"),
                F.concat(scaled_values(features), encoded).alias("x"),
            )
            for model, features in feature_sets.items()
        ]
    )
    cols = [c for c in df_with_stats.columns if not c.split("__")[0] in ("med", "mean", "std", "mode", "vocab")]
    return df_with_stats.select(*cols, F.inline(per_model))


def feature_matrix(features_df: DataFrame) -> DataFrame:
    """Named numeric feature sets and the three categorical inputs of each trade, nulls kept."""
    sets = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature_set"),
                F.array(*[F.lit(f) for f in feats]).alias("names"),
                F.array(*[F.col(f).cast("double") for f in feats]).alias("numeric"),
            )
            for name, feats in (("live", config.LIVE_FEATURES), ("post_trade", config.POST_TRADE_FEATURES))
        ]
    )
    return features_df.select(
        *KEY,
        F.inline(sets),
        F.array(*[F.col(c) for c in config.CATEGORICAL_FEATURES]).alias("categorical"),
    )


def impute_standardize(features_df: DataFrame) -> DataFrame:
    """Per trader and feature set: kept feature names and their imputed, standardised values."""
    all_features = list(dict.fromkeys(config.POST_TRADE_FEATURES + config.LIVE_FEATURES))
    features_df = cut_lineage(features_df.select(*KEY, *all_features))
    df = features_df.join(numeric_stats(features_df, all_features), "trader_id", "left")
    sets = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature_set"),
                kept_names(feats).alias("kept_names"),
                scaled_values(feats).alias("scaled"),
            )
            for name, feats in (("live", config.LIVE_FEATURES), ("post_trade", config.POST_TRADE_FEATURES))
        ]
    )
    return df.select(*KEY, F.inline(sets))


def category_encoding(features_df: DataFrame) -> DataFrame:
    """Per trade: the trader's category names and this trade's one-hot vector."""
    features_df = cut_lineage(features_df.select(*KEY, *config.CATEGORICAL_FEATURES))
    df = features_df.join(category_stats(features_df), "trader_id", "left")
    return df.select(*KEY, category_names().alias("categories"), one_hot().alias("one_hot"))
