"""Isolation forests per trader and model (Liu, Ting and Zhou, ICDM 2008).

Most accounts are small: one task fits an account's forest, scores its rows and
calibrates the scores, so the trees never leave the task unless they are to be stored.

For a large account, Spark numbers the fit rows, brings the rows that the trees draw
together, fits them in one task, and scores every row with ``cogroup`` against the
account's model, salted into buckets so that many tasks share the work. Offsets, flags
and the min-max drift score then come from grouped aggregates.

Inside a task the forest is NumPy: all trees grow together one level at a
time, so Python overhead does not grow with the number of nodes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tradelens import config
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.workspace import join_growing

KEY = ["trader_id", "source_file", "source_row"]

# The columns that a trade's scores end up in, one set per model.
ADDED = {"score": [f"{model}_{column}" for model in config.FEATURE_SETS for column in ("raw_score", "drift_flag", "drift_score")]}

# Fit rows numbered together in one window; larger accounts are split into such parts.
NUMBERED_ROWS = 10_000
# Rows of one trader scored together in one group; larger accounts are split into buckets.
SCORE_BUCKET_ROWS = 20_000
# Accounts with more rows are fitted, scored and calibrated by many tasks.
ACCOUNT_ROWS = NUMBERED_ROWS

EULER_GAMMA = 0.5772156649


def average_path_length(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def _seed(*parts) -> list[int]:
    return [zlib.crc32(str(p).encode()) for p in parts]


def _choose_splits(x: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rng):
    """Per node (rows grouped by ``starts``): a split feature drawn uniformly among the
    features that vary in the node, and that feature's range; -1 where none varies.

    A few rounds draw a feature uniformly and reject it when constant in the node,
    which gives the uniform choice among varying features cheaply; nodes still
    open afterwards are settled by one exact scan of all features.
    """
    d = x.shape[1]
    chosen = np.full(starts.size, -1, dtype=np.int64)
    lo_v = np.zeros(starts.size)
    hi_v = np.zeros(starts.size)
    values = x.ravel()
    idx = np.flatnonzero(sizes > 1)
    for _ in range(3):
        if idx.size == 0:
            return chosen, lo_v, hi_v
        drawn = rng.integers(0, d, size=idx.size)
        own_rows, own_starts = _rows_of(rows, starts, sizes, idx)
        vals = values[own_rows * d + np.repeat(drawn, sizes[idx])]
        mn = np.minimum.reduceat(vals, own_starts)
        mx = np.maximum.reduceat(vals, own_starts)
        varies = mx > mn
        settled = idx[varies]
        chosen[settled] = drawn[varies]
        lo_v[settled] = mn[varies]
        hi_v[settled] = mx[varies]
        idx = idx[~varies]
    if idx.size == 0:
        return chosen, lo_v, hi_v
    # Exact scan of the remaining nodes: all features, vectorised over nodes.
    own_rows, own_starts = _rows_of(rows, starts, sizes, idx)
    cols = np.ascontiguousarray(x[own_rows].T)
    mins = np.minimum.reduceat(cols, own_starts, axis=1).T
    maxs = np.maximum.reduceat(cols, own_starts, axis=1).T
    varying = maxs > mins
    n_var = varying.sum(axis=1)
    has = n_var > 0
    pick = np.minimum((rng.random(idx.size) * n_var).astype(np.int64), np.maximum(n_var - 1, 0))
    f = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1)
    settled = idx[has]
    chosen[settled] = f[has]
    lo_v[settled] = mins[has, f[has]]
    hi_v[settled] = maxs[has, f[has]]
    return chosen, lo_v, hi_v


def _rows_of(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of some of the nodes, still grouped, and where each of these nodes starts among them."""
    if nodes.size == starts.size:
        return rows, starts
    own = sizes[nodes]
    own_starts = np.cumsum(own) - own
    return rows[np.arange(own.sum()) + np.repeat(starts[nodes] - own_starts, own)], own_starts


def draw_rows(n: int, seed_parts: tuple, trees: int = config.TREE_COUNT) -> np.ndarray:
    """For each tree, min(MAX_SAMPLES, n) distinct row numbers from 0 to n - 1."""
    m = min(config.MAX_SAMPLES, n)
    if m == n:
        return np.broadcast_to(np.arange(n), (trees, n))
    rng = np.random.default_rng(_seed(*seed_parts, "rows"))
    return np.stack([rng.choice(n, m, replace=False) for _ in range(trees)])


def _short_points(points: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Split points rounded to single precision, where the rounded point still splits the node."""
    short = points.astype(np.float32).astype(np.float64)
    return np.where((short > lo) & (short <= hi), short, points)


def grow_forest(
    x: np.ndarray,
    n_total: int,
    seed_parts: tuple,
    trees: int = config.TREE_COUNT,
    numbers: np.ndarray | None = None,
    paths: np.ndarray | None = None,
):
    """Grow ``trees`` isolation trees, each on its drawn rows out of ``n_total``.

    ``x`` holds the drawn rows in the order of their ``numbers`` (all rows when None).
    ``paths`` (rows x trees) receives the path length of every drawn row in the trees that drew it.

    Returns (depth, sample size, feat, thr): complete-tree layout with 2**(depth+1)-1 slots per
    tree; ``feat`` is the split feature (-1 at a leaf, -2 where there is no node), ``thr`` the
    split point, or at a leaf its path length (depth + c(leaf size)).
    """
    d = x.shape[1]
    x = np.ascontiguousarray(x)
    sample = draw_rows(n_total, seed_parts, trees)  # (T, m)
    if numbers is not None:
        sample = np.searchsorted(numbers, sample)
    m = sample.shape[1]
    depth = int(np.ceil(np.log2(max(m, 2))))
    slots = 2 ** (depth + 1) - 1
    rng = np.random.default_rng(_seed(*seed_parts))
    feat = np.full((trees, slots), -2, dtype=np.int64)
    thr = np.zeros((trees, slots), dtype=np.float64)
    # Rows in open nodes, grouped by node; nodes are in the order of tree and slot.
    rows = sample.ravel()
    tree, node = np.arange(trees), np.zeros(trees, dtype=np.int64)
    sizes = np.full(trees, m)
    for level in range(depth + 1):
        starts = np.cumsum(sizes) - sizes
        if d > 0 and level < depth:
            chosen, lo_v, hi_v = _choose_splits(x, rows, starts, sizes, rng)
        else:
            chosen = np.full(sizes.size, -1, dtype=np.int64)
        split = chosen >= 0
        leaf = np.flatnonzero(~split)
        # Leaves: path length = node depth + c(size).
        lengths = level + average_path_length(sizes[leaf])
        feat[tree[leaf], node[leaf]] = -1
        thr[tree[leaf], node[leaf]] = lengths
        if paths is not None and leaf.size:
            own_rows, _ = _rows_of(rows, starts, sizes, leaf)
            paths[own_rows, np.repeat(tree[leaf], sizes[leaf])] = np.repeat(lengths, sizes[leaf])
        inner = np.flatnonzero(split)
        if not inner.size:
            break
        rows, starts = _rows_of(rows, starts, sizes, inner)
        tree, node, sizes, chosen = tree[inner], node[inner], sizes[inner], chosen[inner]
        lo_v, hi_v = lo_v[inner], hi_v[inner]
        point = _short_points(lo_v + rng.random(inner.size) * (hi_v - lo_v), lo_v, hi_v)
        feat[tree, node] = chosen
        thr[tree, node] = point
        # Every node's rows are parted into those left of the point and the others.
        left = x.ravel()[rows * d + np.repeat(chosen, sizes)] < np.repeat(point, sizes)
        before = np.cumsum(left) - left
        first = before[starts]
        n_left = np.add.reduceat(left, starts, dtype=np.int64)
        place = np.arange(rows.size)
        to_left = np.repeat(starts - first, sizes) + before
        to_right = place + np.repeat(n_left + first, sizes) - before
        parted = np.empty_like(rows)
        parted[np.where(left, to_left, to_right)] = rows
        sizes = np.stack([n_left, sizes - n_left], axis=1).ravel()
        node = np.stack([2 * node + 1, 2 * node + 2], axis=1).ravel()
        tree = np.repeat(tree, 2)
        held = sizes > 0
        rows, sizes, node, tree = parted, sizes[held], node[held], tree[held]
    return depth, m, feat.ravel(), thr.ravel()


def path_lengths(x: np.ndarray, depth: int, feat: np.ndarray, thr: np.ndarray, trees: int) -> np.ndarray:
    """Mean path length of each row of ``x`` over the trees."""
    slots = 2 ** (depth + 1) - 1
    n = x.shape[0]
    out = np.empty(n, dtype=np.float64)
    base = (np.arange(trees) * slots)[None, :]
    for start in range(0, n, 2048):
        xb = x[start : start + 2048]
        nb = xb.shape[0]
        node = np.zeros((nb, trees), dtype=np.int64)
        for _ in range(depth):
            f = feat[base + node]
            inner = f >= 0
            if not inner.any():
                break
            fv = np.where(inner, f, 0)
            vals = np.take_along_axis(xb, fv, axis=1) if xb.shape[1] else np.zeros_like(fv, dtype=np.float64)
            left = vals < thr[base + node]
            node = np.where(inner, np.where(left, 2 * node + 1, 2 * node + 2), node)
        out[start : start + nb] = thr[base + node].mean(axis=1)
    return out


def anomaly_scores(x: np.ndarray, depth: int, m: int, feat: np.ndarray, thr: np.ndarray, trees: int) -> np.ndarray:
    """s = 2^(-E[h(x)] / c(m)); higher is more unusual."""
    return np.power(2.0, -path_lengths(x, depth, feat, thr, trees) / average_path_length(m))


def pack_trees(feat: np.ndarray, thr: np.ndarray) -> bytes:
    """The nodes of a forest without its empty slots; split points take four bytes where that loses nothing."""
    held = feat > -2
    kinds, values = feat[held].astype("<i2"), thr[held]
    points = values[kinds >= 0]
    lengths, length_of = np.unique(values[kinds < 0], return_inverse=True)
    short = points.astype("<f4")
    exact = short == points
    short[~exact] = np.nan
    parts = [np.packbits(held), kinds, lengths, length_of.astype("<u2"), short, points[~exact]]
    sizes = np.array([part.nbytes for part in parts], dtype="<u4")
    return zlib.compress(b"".join(part.tobytes() for part in (sizes, *parts)), 1)


def unpack_trees(data: bytes, depth: int, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """``feat`` and ``thr`` as they were packed."""
    raw = zlib.decompress(data)
    kinds_of = ["<u1", "<i2", "<f8", "<u2", "<f4", "<f8"]
    ends = 4 * len(kinds_of) + np.cumsum(np.frombuffer(raw, "<u4", len(kinds_of)).astype(np.int64))
    starts = [4 * len(kinds_of), *ends[:-1]]
    bits, kinds, lengths, length_of, short, long = (
        np.frombuffer(raw[a:b], kind) for a, b, kind in zip(starts, ends, kinds_of)
    )
    slots = trees * (2 ** (depth + 1) - 1)
    held = np.unpackbits(bits, count=slots).astype(bool)
    points = short.astype(np.float64)
    points[np.isnan(points)] = long
    values = np.empty(len(kinds))
    values[kinds >= 0], values[kinds < 0] = points, lengths[length_of]
    feat, thr = np.full(slots, -2, dtype=np.int64), np.zeros(slots)
    feat[held], thr[held] = kinds, values
    return feat, thr


TREES_SCHEMA = T.StructType(
    [
        T.StructField("trader_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("tree_count", T.IntegerType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("feature_count", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("trees", T.BinaryType()),
    ]
)
CALIBRATION = ["offset", "train_min", "train_max"]
ACCOUNT_SCHEMA = T.StructType(
    [
        *TREES_SCHEMA.fields,
        *[T.StructField(name, T.DoubleType()) for name in CALIBRATION],
        T.StructField("source_file", T.ArrayType(T.StringType())),
        T.StructField("source_row", T.ArrayType(T.LongType())),
        T.StructField("is_fit", T.ArrayType(T.BooleanType())),
        T.StructField("neg_score", T.ArrayType(T.DoubleType())),
    ]
)


def _account_fitter(contamination: float, keep_trees: bool):
    """Fits, scores and calibrates one trader's model from all of its rows."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("source_file", "ascending"), ("source_row", "ascending")])
        is_fit = rows["is_fit"].to_numpy()
        n_fit = int(is_fit.sum())
        names = ACCOUNT_SCHEMA.names
        if not n_fit:
            return pa.table({name: [] for name in names}, schema=to_arrow_schema(ACCOUNT_SCHEMA))
        trader, model = rows["trader_id"][0].as_py(), rows["model"][0].as_py()
        values = pa.concat_arrays([chunk.flatten() for chunk in rows["x"].chunks])
        x = values.to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        # Up to MAX_SAMPLES fit rows are in every tree, so their paths are known from growing it.
        whole = n_fit <= config.MAX_SAMPLES
        paths = np.empty((n_fit, config.TREE_COUNT)) if whole else None
        depth, m, feat, thr = grow_forest(x[is_fit], n_fit, (config.SEED, trader, model), paths=paths)
        lengths = np.empty(rows.num_rows)
        if whole:
            lengths[is_fit] = paths.mean(axis=1)
        others = ~is_fit if whole else np.ones(rows.num_rows, dtype=bool)
        lengths[others] = path_lengths(x[others], depth, feat, thr, config.TREE_COUNT)
        neg = -np.power(2.0, -lengths / average_path_length(m))
        ordered = np.sort(neg[is_fit])
        position = contamination * (n_fit - 1)
        low, high = ordered[int(np.floor(position))], ordered[int(np.ceil(position))]
        offset = low + (high - low) * (position - np.floor(position))
        trees = pack_trees(feat, thr) if keep_trees else None
        row = [trader, model, config.TREE_COUNT, m, x.shape[1], depth, trees]
        row += [offset, ordered[0] - offset, ordered[-1] - offset]
        row += [rows["source_file"].to_pylist(), rows["source_row"].to_numpy(), is_fit, neg]
        return pa.table({name: [value] for name, value in zip(names, row)}, schema=to_arrow_schema(ACCOUNT_SCHEMA))

    return fit


def fit_accounts(inputs: DataFrame, contamination: float = config.CONTAMINATION, keep_trees: bool = False) -> DataFrame:
    """One row per trader and model: the fitted forest, its calibration and the -s of every row, as lists.

    For accounts of up to about ACCOUNT_ROWS rows. ``trees`` is null unless ``keep_trees``.
    """
    rows = inputs.select("trader_id", "model", "source_file", "source_row", "is_fit", "x")
    return rows.groupBy("trader_id", "model").applyInArrow(_account_fitter(contamination, keep_trees), ACCOUNT_SCHEMA)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("number", kind="stable")
    trader, model = int(pdf["trader_id"].iloc[0]), str(pdf["model"].iloc[0])
    n_total = int(pdf["n_fit"].iloc[0])
    x = np.array([np.asarray(v, dtype=np.float64) for v in pdf["x"]], dtype=np.float64)
    if x.ndim == 1:
        x = x.reshape(len(pdf), -1)
    depth, m, feat, thr = grow_forest(x, n_total, (config.SEED, trader, model), numbers=pdf["number"].to_numpy())
    return pd.DataFrame(
        {
            "trader_id": [trader],
            "model": [model],
            "tree_count": [config.TREE_COUNT],
            "sample_size": [m],
            "feature_count": [int(x.shape[1])],
            "depth": [depth],
            "trees": [pack_trees(feat, thr)],
        }
    )


def _drawn_numbers(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The row numbers that the trees of each (trader, model) draw, once each."""
    for pdf in groups:
        for trader, model, n in zip(pdf["trader_id"], pdf["model"], pdf["n_fit"]):
            drawn = np.unique(draw_rows(int(n), (config.SEED, int(trader), str(model)))[: None if n > config.MAX_SAMPLES else 1])
            yield pd.DataFrame({"trader_id": trader, "model": model, "n_fit": n, "number": drawn})


def number_rows(fit_rows: DataFrame) -> DataFrame:
    """Number the rows of each (trader_id, model) from 0 and add their count, n_fit.

    Rows are dealt into parts of about NUMBERED_ROWS, numbered inside their part, and
    shifted by the rows of earlier parts, so a large account is never in one window.
    """
    group = ["trader_id", "model"]
    counts = fit_rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_fit"))
    parts = F.ceil(F.col("n_fit") / NUMBERED_ROWS)
    dealt = fit_rows.join(counts, group).withColumn("part", F.pmod(F.xxhash64("source_file", "source_row"), parts))
    inside = Window.partitionBy(*group, "part").orderBy("source_file", "source_row")
    sizes = dealt.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy(*group).orderBy("part")) - F.col("size")
    return (
        dealt.withColumn("inside", F.row_number().over(inside) - 1)
        .join(sizes.select(*group, "part", earlier.alias("earlier")), [*group, "part"])
        .withColumn("number", F.col("earlier") + F.col("inside"))
        .drop("part", "inside", "earlier")
    )


def fit_forests(inputs: DataFrame, fit_col: str = "is_fit") -> DataFrame:
    """One forest per (trader_id, model) from the fit rows of ``inputs`` (columns: key, model, x, fit flag).

    Every tree draws from all fit rows. Only drawn rows travel to the fit: at most
    TREE_COUNT x MAX_SAMPLES, however large the account.
    """
    group = ["trader_id", "model"]
    fit_rows = inputs.where(F.col(fit_col)).select(*group, "source_file", "source_row", "x")
    counts = fit_rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_fit"))
    drawn = counts.mapInPandas(_drawn_numbers, "trader_id long, model string, n_fit long, number long")
    rows = join_growing(number_rows(fit_rows), drawn.drop("n_fit"), [*group, "number"])
    return rows.groupBy(*group).applyInPandas(_fit_group, TREES_SCHEMA)


SCORES_SCHEMA = T.StructType(
    [
        T.StructField("trader_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("neg_score", T.DoubleType()),
    ]
)


def _score_group(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or model.empty:
        return pd.DataFrame({f.name: [] for f in SCORES_SCHEMA.fields})
    mrow = model.iloc[0]
    feat, thr = unpack_trees(mrow["trees"], int(mrow["depth"]), int(mrow["tree_count"]))
    x = np.array([np.asarray(v, dtype=np.float64) for v in rows["x"]], dtype=np.float64)
    if x.ndim == 1:
        x = x.reshape(len(rows), -1)
    s = anomaly_scores(x, int(mrow["depth"]), int(mrow["sample_size"]), feat, thr, int(mrow["tree_count"]))
    return pd.DataFrame(
        {
            "trader_id": rows["trader_id"].astype("int64").values,
            "source_file": rows["source_file"].values,
            "source_row": rows["source_row"].astype("int64").values,
            "model": rows["model"].values,
            "neg_score": -s,
        }
    )


def score_rows(inputs: DataFrame, forests: DataFrame) -> DataFrame:
    """-s for every row of ``inputs`` against its trader's forest for that model.

    Rows and models are cogrouped by (trader_id, model, bucket); an account with
    more than SCORE_BUCKET_ROWS rows is split over several buckets, each getting a
    copy of the (bounded-size) model.
    """
    sizes = inputs.groupBy("trader_id", "model").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(SCORE_BUCKET_ROWS)), F.lit(1)).cast("int").alias("buckets")
    )
    rows = (
        inputs.join(sizes, ["trader_id", "model"])
        .withColumn("bucket", F.pmod(F.xxhash64("source_file", "source_row"), F.col("buckets")).cast("int"))
        .select("trader_id", "model", "bucket", "source_file", "source_row", "x")
    )
    # An outer join keeps the trees where they are; a model without rows gets no bucket.
    models = forests.join(sizes, ["trader_id", "model"], "left").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    ).drop("buckets")
    keys = ["trader_id", "model", "bucket"]
    return rows.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(_score_group, SCORES_SCHEMA)


def calibrate_scores(scores: DataFrame, contamination: float = config.CONTAMINATION) -> DataFrame:
    """Per (trader_id, model): offset (contamination quantile of -s over fit rows) and the fit rows' raw range.

    ``scores`` carries ``neg_score`` and the boolean ``is_fit``.
    """
    fit = scores.where(F.col("is_fit"))
    offsets = exact_quantiles(
        fit, ["trader_id", "model"], {"s": F.col("neg_score")}, {"offset": ("s", contamination)}
    )
    return (
        fit.join(offsets, ["trader_id", "model"])
        .groupBy("trader_id", "model", "offset")
        .agg(
            F.min(F.col("neg_score") - F.col("offset")).alias("train_min"),
            F.max(F.col("neg_score") - F.col("offset")).alias("train_max"),
        )
    )


def decide(scores: DataFrame, calibration: DataFrame | None = None) -> DataFrame:
    """raw_score, drift_flag and drift_score of scored rows.

    The model's calibration is joined to the rows unless they carry it already.
    """
    if calibration is not None:
        scores = scores.join(calibration, ["trader_id", "model"])
    df = scores.withColumn("raw_score", F.col("neg_score") - F.col("offset"))
    return df.withColumns(
        {
            "drift_flag": F.when(F.col("raw_score") < 0, F.lit(-1)).otherwise(F.lit(1)),
            "drift_score": F.lit(1.0)
            - (F.col("raw_score") - F.col("train_min")) / (F.col("train_max") - F.col("train_min") + F.lit(1e-9)),
        }
    )
