"""Per-series calendar regression, fitted for every series at once.

The model of a series is least squares with an intercept on its training points. Features are
a Monday-Friday flag and one-hot levels of month, day of month, hour, minute and weekday; all
levels are kept, so the design is rank-deficient and the minimum-norm solution of the centred
system is used. A level that has no training point gets coefficient 0.

Scale design: a series may hold billions of points, so points never travel to one Python
worker. Spark aggregates the sufficient statistics instead:

1. each training point contributes its level pairs to the series' Gram matrix ``[X 1]^T [X 1]`` and
   to ``X^T y``. They are summed where the points lie, in blocks, so only partial sums are shuffled, at
   most 136 x 136 numbers for each series and task;
2. a grouped Pandas function solves each small system with an eigen-decomposition.

Scoring joins points to the one-row-per-series model table, and R² is a conditional
aggregation of the scored points. All of it stays in built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT
from ..functions.scoring import r2_from_sums
from ..functions.timecols import calendar_columns, clock, second_of_day

# Layout of the feature vector: index 0 is the weekday flag, then the one-hot blocks.
WORKDAY_IDX = 0
MONTH_BASE = 0      # month m (1..12)   -> m
DAY_BASE = 12       # day d (1..31)     -> 12 + d
HOUR_BASE = 44      # hour h (0..23)    -> 44 + h
MINUTE_BASE = 68    # minute m (0..59)  -> 68 + m
WEEKDAY_BASE = 128  # weekday w (0..6)  -> 128 + w
N_FEATURES = 135
CONST_IDX = 135     # the always-on column of the augmented Gram matrix
DIM = 136


def with_calendar(df: DataFrame, epoch_col: str = "epoch_s",
                  offset_s: int = DEFAULT.utc_offset_s) -> DataFrame:
    return df.withColumns(calendar_columns(epoch_col, offset_s))


# Each calendar part with its base, which gives a level's position in the feature vector, and its bits in a packed number.
_LEVELS = {"month": (MONTH_BASE, 4), "day": (DAY_BASE, 5), "hour": (HOUR_BASE, 5), "minute": (MINUTE_BASE, 6), "weekday": (WEEKDAY_BASE, 3)}
# Points are summed in blocks of about this many; a block takes some 50 MB.
SUMMED_POINTS = 200_000


def _packed_levels() -> Column:
    """A point's calendar parts as one integer, since few columns travel faster to Python."""
    packed = F.lit(0)
    for part, (_, bits) in _LEVELS.items():
        packed = F.shiftleft(packed, bits).bitwiseOR(F.col(part))
    return packed


def _unpacked_levels(packed: np.ndarray) -> list[np.ndarray]:
    """Positions of each point's levels in the feature vector, in ascending order."""
    found = []
    for base, bits in reversed(_LEVELS.values()):
        found.append((packed & ((1 << bits) - 1)) + base)
        packed = packed >> bits
    return found[::-1]


def _numbered(columns: list[pa.ChunkedArray]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers equal rows of the key columns: each row's number, and a row that has each number."""
    number = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        coded = column.combine_chunks().dictionary_encode("encode")
        number = number * len(coded.dictionary) + coded.indices.to_numpy()
        number = pd.factorize(number)[0]
    return number, np.unique(number, return_index=True)[1]


def _count_cells(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells below ``size`` and how often each occurs."""
    if size > 4 * len(cells):
        return np.unique(cells, return_counts=True)
    counts = np.bincount(cells, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _block_sums(points: pa.Table, keys: list[str]) -> pa.Table:
    """The Gram entries of a block of points, for each of its series."""
    series, first = _numbered([points[k] for k in keys])
    value = points["value"].to_numpy()
    y = value - points["center"].to_numpy()
    levels = [*_unpacked_levels(points["_levels"].to_numpy().astype(np.int64)), np.full(len(y), CONST_IDX)]
    # Levels are strictly increasing, so i <= j holds for every pair.
    cells = [series * DIM * DIM + levels[i] * DIM + levels[j] for i in range(len(levels)) for j in range(i, len(levels))]
    cell, count = _count_cells(np.concatenate(cells), len(first) * DIM * DIM)
    owner, pair = np.divmod(cell, DIM * DIM)
    sums = sum(np.bincount(series * DIM + level, y, len(first) * DIM) for level in levels)
    lo, hi = np.full(len(first), np.inf), np.full(len(first), -np.inf)
    np.minimum.at(lo, series, value)
    np.maximum.at(hi, series, value)
    totals = {"ysum": np.where(pair % DIM == CONST_IDX, sums[owner * DIM + pair // DIM], 0.0),
              "ysq": np.bincount(series, y * y, len(first))[owner], "lo": lo[owner], "hi": hi[owner]}
    rows = points.select([*keys, "center"]).take(pa.array(first[owner]))
    for name, column in {"pair": pair.astype(np.int32), "cnt": count.astype(np.int64), **totals}.items():
        rows = rows.append_column(name, pa.array(column))
    return rows


def gram_statistics(train: DataFrame, keys: list[str]) -> DataFrame:
    """Sparse augmented Gram entries per series: one row per non-zero upper-triangle pair.

    Expects calendar columns, ``value`` and the series ``center``. Columns: keys, center,
    pair (i * DIM + j, i <= j), cnt, ysum (sum of value - center over points having level i, only
    on pairs with the constant), ysq, lo, hi (only read on the constant-constant pair). Each task
    sums its points in blocks, so few rows for each series are left to group.
    """
    points = train.select(*keys, "center", "value", _packed_levels().alias("_levels"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SUMMED_POINTS:
                yield from _block_sums(pa.Table.from_batches(held), keys).to_batches()
                held, rows = [], 0
        if rows:
            yield from _block_sums(pa.Table.from_batches(held), keys).to_batches()

    schema = T.StructType([*points.select(*keys, "center").schema.fields, T.StructField("pair", T.IntegerType()),
                           T.StructField("cnt", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in ("ysum", "ysq", "lo", "hi")]])
    return (points.mapInArrow(sums, schema).groupBy(*keys, "center", "pair")
            .agg(F.sum("cnt").alias("cnt"), F.sum("ysum").alias("ysum"), F.sum("ysq").alias("ysq"),
                 F.min("lo").alias("lo"), F.max("hi").alias("hi")))


def assemble_gram(pdf: pd.DataFrame):
    """Dense augmented Gram matrix A, the vector t (sums of value - center per column), the
    series center and the constant-constant row, from one series' sparse Gram entries."""
    pair = pdf["pair"].to_numpy()
    i, j = pair // DIM, pair % DIM
    cnt = pdf["cnt"].to_numpy(dtype=float)
    A = np.zeros((DIM, DIM))
    A[i, j] = cnt
    A[j, i] = cnt
    t = np.zeros(DIM)
    on_const = j == CONST_IDX
    t[i[on_const]] = pdf["ysum"].to_numpy()[on_const]
    cc = pdf[pair == CONST_IDX * DIM + CONST_IDX].iloc[0]
    # The weekday flag is the sum of the Monday..Friday dummies, which never co-occur.
    wd = slice(WEEKDAY_BASE, WEEKDAY_BASE + 5)
    row = A[wd, :].sum(axis=0)
    A[WORKDAY_IDX, :] = row
    A[:, WORKDAY_IDX] = row
    A[WORKDAY_IDX, WORKDAY_IDX] = row[wd].sum()
    t[WORKDAY_IDX] = t[wd].sum()
    return A, t, float(pdf["center"].iloc[0]), cc


def _model_row(pdf: pd.DataFrame, keys: list[str], n: float, intercept: float, beta) -> pd.DataFrame:
    out = {k: [pdf[k].iloc[0]] for k in keys}
    out["n_train"] = [int(n)]
    out["intercept"] = [float(intercept)]
    out["coef"] = [list(map(float, beta))]
    return pd.DataFrame(out)


def solve(A: np.ndarray, t: np.ndarray, center: float, lo: float, hi: float, rcond: float):
    """Intercept, coefficients and explained sum of squares of the minimum-norm least squares."""
    n = A[CONST_IDX, CONST_IDX]
    s = A[:N_FEATURES, CONST_IDX]
    ybar_c = t[CONST_IDX] / n
    if lo == hi:
        return lo, np.zeros(N_FEATURES), 0.0
    G = A[:N_FEATURES, :N_FEATURES] - np.outer(s, s) / n
    b = t[:N_FEATURES] - s * ybar_c
    w, V = np.linalg.eigh(G)
    keep = w > rcond * max(float(w.max()), 1.0)
    Vk = V[:, keep]
    beta = Vk @ ((Vk.T @ b) / w[keep])
    return center + ybar_c - (s / n) @ beta, beta, float(b @ beta)


def solve_gram(pdf: pd.DataFrame, keys: list[str], rcond: float) -> pd.DataFrame:
    """Minimum-norm least squares of one series from its Gram entries, with its training R²."""
    A, t, center, cc = assemble_gram(pdf)
    intercept, beta, explained = solve(A, t, center, cc["lo"], cc["hi"], rcond)
    n = A[CONST_IDX, CONST_IDX]
    spread = cc["ysq"] - t[CONST_IDX] ** 2 / n
    r2 = np.nan if n < 2 else 1.0 if cc["lo"] == cc["hi"] else explained / spread if spread > 0 else 0.0
    return _model_row(pdf, keys, n, intercept, beta).assign(r2_train=r2)


def model_schema(gram: DataFrame, keys: list[str]) -> T.StructType:
    key_fields = [f for f in gram.schema.fields if f.name in keys]
    return T.StructType(key_fields + [
        T.StructField("n_train", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
    ])


def train_gram(split: DataFrame, keys: list[str], epoch_col: str = "epoch_s", cfg=DEFAULT) -> DataFrame:
    train = with_calendar(split.filter("is_train"), epoch_col, cfg.utc_offset_s)
    return gram_statistics(train, keys)


def fit_models(split: DataFrame, keys=("tag_id",), epoch_col: str = "epoch_s",
               cfg=DEFAULT) -> DataFrame:
    """One model row per series with at least one training point: keys, n_train, intercept, coef, r2_train.

    The R² follows from the sums of the fit, so regular series are known before any point is scored. It
    is NULL under two training points.
    """
    keys = list(keys)
    gram = train_gram(split, keys, epoch_col, cfg)
    rcond = cfg.eig_rcond
    return gram.groupBy(*keys).applyInPandas(lambda pdf: solve_gram(pdf, keys, rcond),
                                             model_schema(gram, keys).add("r2_train", T.DoubleType()))


def fitted_value(coef: str = "coef", intercept: str = "intercept") -> Column:
    """Intercept plus the coefficients of the levels a point has (1-based array access)."""
    c = F.col(coef)
    return (F.col(intercept)
            + F.element_at(c, F.lit(WORKDAY_IDX + 1)) * F.col("workday")
            + F.element_at(c, F.col("month") + MONTH_BASE + 1)
            + F.element_at(c, F.col("day") + DAY_BASE + 1)
            + F.element_at(c, F.col("hour") + HOUR_BASE + 1)
            + F.element_at(c, F.col("minute") + MINUTE_BASE + 1)
            + F.element_at(c, F.col("weekday") + WEEKDAY_BASE + 1))


# A model row is the series keys, two numbers and 135 coefficients (about 1.2 KB), so this
# bound keeps a broadcast model table under about 60 MB.
MAX_BROADCAST_MODELS = 50_000


def score_points(split: DataFrame, models: DataFrame, keys=("tag_id",), epoch_col: str = "epoch_s",
                 cfg=DEFAULT, n_models: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds calendar columns, ``fitted`` and the model's ``carry`` columns to every point of a series that has a model.

    With a known model count under ``MAX_BROADCAST_MODELS`` the one-row-per-series model table
    is broadcast, so the points are scored where they lie. Otherwise (or when the count is not
    known) the join is left to Spark: a shuffled join whose skewed partitions adaptive
    execution splits, or a broadcast if the measured size turns out small.
    """
    keys = list(keys)
    pts = with_calendar(split, epoch_col, cfg.utc_offset_s)
    m = models.select(*keys, "intercept", "coef", *carry)
    if n_models is not None and n_models <= MAX_BROADCAST_MODELS:
        m = F.broadcast(m)
    return (pts.join(m, keys)
            .withColumn("fitted", fitted_value())
            .drop("coef"))


def slot_statistics(scored: DataFrame, keys=("tag_id",), epoch_col: str = "epoch_s",
                    offset_s: int = DEFAULT.utc_offset_s) -> DataFrame:
    """Mergeable sums of scored points per series, set (train/test), weekday and time of day.

    Fit quality and both curves are derived from this table, so the scored points are read
    once. It has at most two rows per series and weekly slot, however long the history.
    """
    keys = list(keys)
    y, f = F.col("value"), F.col("fitted")
    yc = y - F.col("center")
    slots = scored.withColumns({"second": second_of_day(epoch_col, offset_s), "WeekDay": F.col("weekday")})
    sums = slots.groupBy(*keys, "intercept", "is_train", "WeekDay", "second").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sum_y"), F.sum(f).alias("sum_f"),
        F.sum((y - f) * (y - f)).alias("sse"), F.sum(yc).alias("s1"), F.sum(yc * yc).alias("s2"),
        F.min(y).alias("lo"), F.max(y).alias("hi"))
    return sums.withColumn("Time", clock("second")).drop("second")


def slot_sums(scored: DataFrame, keys: list[str], weekly: bool, epoch_col: str = "epoch_s",
              offset_s: int = DEFAULT.utc_offset_s) -> DataFrame:
    """Sums of actual and fitted values per series and time of day (weekly: and weekday), all that a curve needs."""
    days = ["WeekDay"] if weekly else []
    slots = scored.withColumns({"second": second_of_day(epoch_col, offset_s), "WeekDay": F.col("weekday")})
    sums = slots.groupBy(*keys, *days, "second").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum_y"), F.sum("fitted").alias("sum_f"))
    return sums.withColumn("Time", clock("second")).drop("second")


def fit_quality(stats: DataFrame, keys=("tag_id",)) -> DataFrame:
    """Training and test R² per series (each set on its own mean), with set sizes."""
    keys = list(keys)
    aggs = []
    for name, cond in (("train", F.col("is_train")), ("test", ~F.col("is_train"))):
        aggs += [
            F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"n_{name}"),
            F.sum(F.when(cond, F.col("sse"))).alias(f"_sse_{name}"),
            F.sum(F.when(cond, F.col("s1"))).alias(f"_s1_{name}"),
            F.sum(F.when(cond, F.col("s2"))).alias(f"_s2_{name}"),
            F.min(F.when(cond, F.col("lo"))).alias(f"_lo_{name}"),
            F.max(F.when(cond, F.col("hi"))).alias(f"_hi_{name}"),
        ]
    df = stats.groupBy(*keys, "intercept").agg(*aggs)
    for name in ("train", "test"):
        n = F.col(f"n_{name}")
        sst = F.col(f"_s2_{name}") - F.col(f"_s1_{name}") * F.col(f"_s1_{name}") / n
        df = df.withColumn(f"r2_{name}", r2_from_sums(
            n, F.col(f"_sse_{name}"), sst, F.col(f"_lo_{name}") == F.col(f"_hi_{name}")))
    return df.select(*keys, "n_train", "n_test", "intercept", "r2_train", "r2_test")


class SeriesModel:
    """The fitted baseline of a set of series: split points, models, scores and fit quality.

    The split points and the model table are materialised in the shared checkpoint folder;
    scores, slot sums and fit quality are lazy DataFrames over them. With ``materialize=False``
    the points are derived anew for each pass, which suits points that are cheap to derive from
    a smaller stored table.
    """

    def __init__(self, split: DataFrame, keys=("tag_id",), epoch_col: str = "epoch_s", cfg=DEFAULT,
                 materialize: bool = True):
        self.keys = list(keys)
        self.cfg = cfg
        eligible = split.filter(F.col("n_points") >= cfg.min_points)
        if materialize:
            # The split points feed the Gram aggregation, the scoring pass and the slot sums,
            # each with its own column pruning, so no single shuffle can be shared between
            # them. Writing the points once to the shared checkpoint folder makes the raw
            # history be read and shuffled once, and bounds recomputation after a lost
            # executor.
            from ..session import cut_lineage
            eligible = cut_lineage(eligible)
        self.split = eligible
        # The model table is small (one row per series): checkpoint it so the grouped solve
        # runs once, and so its row count proves its size before it is broadcast.
        from ..session import cut_lineage
        self.models = cut_lineage(fit_models(eligible, self.keys, epoch_col, cfg))
        self.n_models = self.models.count()
        self.scored = score_points(eligible, self.models, self.keys, epoch_col, cfg, self.n_models)
        self.slot_stats = slot_statistics(self.scored, self.keys, epoch_col, cfg.utc_offset_s)
        self.quality = fit_quality(self.slot_stats, self.keys)

    def cut(self) -> "SeriesModel":
        """Materialise the slot table in the shared checkpoint folder, so later stages
        (quality, both curves, writes) restart from it after a lost executor."""
        from ..session import cut_lineage
        self.slot_stats = cut_lineage(self.slot_stats)
        self.quality = fit_quality(self.slot_stats, self.keys)
        return self

    def regular(self) -> DataFrame:
        """Series whose training R² is strictly above the acceptance limit (NULL fails)."""
        return self.quality.filter(F.col("r2_train") > self.cfg.min_r2)
