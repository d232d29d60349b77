"""Deterministic, skew-safe train/test split of series points.

Within a series, points are ordered by the hex MD5 digest of ``'<seed>:<tag_id>:<epoch_s>'``
and then by time; the first ``ceil(share * n)`` points are the test set. The order can be
reproduced by any engine that has MD5.

A plain ``row_number()`` over the series would sort a whole series in one task, and a single
sensor may hold a large share of all rows. Instead the digest's leading hex digits form a
bucket: points are ranked inside ``(series, bucket)`` partitions, and a per-bucket count table
supplies each bucket's offset. The number of digits grows with the series, so a bucket holds
at most about ``BUCKET_POINTS`` points and the count table stays tiny (one row per bucket):
an ordinary series is one bucket, a series of a trillion points is 16**6 buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.scoring import is_usable
from ..session import cut_lineage, task_count
from .joins import attach


def split_digest(hash_key="tag_id", time_col="epoch_s", seed: int = DEFAULT.split_seed) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(hash_key).cast("string"),
                             F.col(time_col).cast("string")))


# A bucket should hold at most this many points of a series; the number of leading hex digits
# used as the bucket grows with the series (16**digits buckets), up to MAX_DIGITS.
BUCKET_POINTS = 50_000
MAX_DIGITS = 6


def bucket_digits(n: Column) -> Column:
    """Fewest hex digits that keep ``n`` points of a series under BUCKET_POINTS per bucket."""
    expr = F.lit(MAX_DIGITS)
    for d in range(MAX_DIGITS - 1, -1, -1):
        expr = F.when(n <= BUCKET_POINTS * 16 ** d, F.lit(d)).otherwise(expr)
    return expr


def _with_bucket(df: DataFrame, hash_key: str, time_col: str, seed: int, digits) -> DataFrame:
    """Adds the digest ``_h`` and its bucket ``_b`` (``digits`` is an int or a column)."""
    n = F.lit(digits) if isinstance(digits, int) else digits
    return (df.withColumn("_h", split_digest(hash_key, time_col, seed))
              .withColumn("_b", F.coalesce(F.conv(F.substr(F.col("_h"), F.lit(1), n), 16, 10).cast("int"),
                                           F.lit(0))))


def _with_digits(df: DataFrame, keys: list[str], time_col: str, sizes: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Adds the number of bucket digits ``_d`` of each row's series, and says how many tasks the rows need.

    Only series that need more than one bucket are listed and attached; all others have 0 digits.
    Rows are counted where they lie, so no series is gathered to find its size.
    """
    if sizes is None:
        sizes = cut_lineage(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    rows = sizes.agg(F.sum("n")).first()[0] or 0
    wide = cut_lineage(sizes.filter(F.col("n") > BUCKET_POINTS).select(*keys, bucket_digits(F.col("n")).alias("_d")))
    dealt = attach(df, wide, keys, time_col, "left").withColumn("_d", F.coalesce("_d", F.lit(0)))
    return dealt, task_count(df.sparkSession, rows)


def _n_test(n: Column, share: Fraction) -> Column:
    # ceil(share * n) in exact integer arithmetic.
    return ((n * share.numerator + (share.denominator - 1)) / share.denominator).cast("bigint")


def _rank(points: DataFrame, keys: list[str], time_col: str, share: Fraction) -> DataFrame:
    counts = points.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"),
                                             F.sum("value").alias("_bs"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.sum("_bn").over(whole).alias("n_points"),
        (F.sum("_bs").over(whole) / F.sum("_bn").over(whole)).alias("center"))
    within = Window.partitionBy(*keys, "_b").orderBy("_h", time_col)
    ranked = points.withColumn("_r", F.row_number().over(within))
    return (ranked.join(offsets, [*keys, "_b"])
            .withColumn("rank", (F.col("_off") + F.col("_r")).cast("bigint"))
            .withColumn("is_train", F.col("rank") > _n_test(F.col("n_points"), share))
            .drop("_off", "_r", "_h", "_b"))


def split_readings(readings: DataFrame, keys=("tag_id",), time_col: str = "epoch_s",
                   hash_key: str = "tag_id", seed: int = DEFAULT.split_seed,
                   share: Fraction = DEFAULT.test_share) -> DataFrame:
    """Raw readings -> split points, with one shuffle of the readings.

    Usable values of one series and time are averaged into a point. Rows are hash-partitioned
    on ``(series, bucket)`` before the averaging, so that the bucket rank reuses the
    partitioning. The bucket width follows each series' row count. Output: keys, time, value, rank, n_points, center (the series mean, used to
    centre sums), is_train. The rank and bucket-count branches read the same shuffle.
    """
    keys = list(keys)
    df = readings.filter(is_usable("value")).select(*keys, time_col, "value")
    df, tasks = _with_digits(df, keys, time_col)
    # Only the small bucket number travels through the shuffle; the 32-character digest is
    # recomputed on the far side, where the rank needs it.
    df = _with_bucket(df, hash_key, time_col, seed, F.col("_d")).drop("_h", "_d").repartition(tasks, *keys, "_b")
    points = (df.groupBy(*keys, "_b", time_col).agg(F.avg("value").alias("value"))
              .withColumn("_h", split_digest(hash_key, time_col, seed)))
    return _rank(points, keys, time_col, share)


def split_points(points: DataFrame, keys=("tag_id",), time_col: str = "epoch_s",
                 hash_key: str = "tag_id", seed: int = DEFAULT.split_seed,
                 share: Fraction = DEFAULT.test_share, sizes: DataFrame | None = None) -> DataFrame:
    """Split points that are already unique per series and time (e.g. aligned channels).

    ``sizes`` may give the known number of points ``n`` of each series.
    """
    # (The bucket is never NULL, so the rank and count branches stay identical and Spark
    # reuses one shuffle of the points for both.)
    keys = list(keys)
    sized, tasks = _with_digits(points, keys, time_col, sizes)
    dealt = _with_bucket(sized, hash_key, time_col, seed, F.col("_d")).drop("_h", "_d").repartition(tasks, *keys, "_b")
    return _rank(dealt.withColumn("_h", split_digest(hash_key, time_col, seed)), keys, time_col, share)


def _position(share_of_all: Column) -> Column:
    """The digest below which about this share of all digests lies, cut to 8 hex digits."""
    digits = F.lower(F.lpad(F.hex((share_of_all * 2.0 ** 32).cast("bigint")), 8, "0"))
    return F.when(share_of_all <= 0, "").when(share_of_all >= 1, "g").otherwise(digits)


def _last_test_points(points: DataFrame, sizes: DataFrame, keys: list[str], time_col: str, digest: Column, share: Fraction,
                      width: float) -> DataFrame:
    """The last test point of each series in the hash order, if it lies within ``width`` deviations of its expected place.

    Digests are spread evenly, so only the few points near that place are listed; those before it are counted.
    """
    wanted = _n_test(F.col("n"), share)
    reach = width / (2 * F.sqrt("n"))
    near = sizes.select(*keys, _position(wanted / F.col("n") - reach).alias("_from"), _position(wanted / F.col("n") + reach).alias("_to"))
    place = F.when(F.col("_h") >= F.col("_from"), F.struct("_h", F.col(time_col).alias("_t")))
    counts = (attach(points.select(*keys, time_col), near, keys, time_col).withColumn("_h", digest)
              .filter(F.col("_h") < F.col("_to")).groupBy(*keys, place.alias("_last")).agg(F.count(F.lit(1)).alias("_c")))
    # The points before the listed ones are one row, which sorts first as NULL.
    ranked = counts.withColumn("_rank", F.sum("_c").over(Window.partitionBy(*keys).orderBy("_last")))
    return ranked.join(sizes, keys).filter(F.col("_last").isNotNull() & (F.col("_rank") == wanted)).select(
        *keys, F.col("n").alias("n_points"), "center", "_last")


def split_in_place(points: DataFrame, sizes: DataFrame, keys=("tag_id",), time_col: str = "epoch_s", hash_key: str = "tag_id",
                   seed: int = DEFAULT.split_seed, share: Fraction = DEFAULT.test_share) -> DataFrame:
    """The split of ``split_points`` without ranks: no point is shuffled, sorted or stored.

    A point is a test point if it comes no later in the hash order than its series' last test point, which
    is found first. ``sizes`` holds the number of points ``n`` and their mean ``center`` for each series. The
    points are read anew for each use, so they should be cheap to derive. Output: the columns of ``points``,
    n_points, center, is_train.
    """
    keys = list(keys)
    digest = split_digest(hash_key, time_col, seed)
    last = cut_lineage(_last_test_points(points, sizes, keys, time_col, digest, share, 6.0))
    missed = cut_lineage(sizes.join(last, keys, "left_anti"))
    if not missed.isEmpty():  # hardly ever: about two series in a billion
        last = cut_lineage(last.unionByName(_last_test_points(points, missed, keys, time_col, digest, share, float("inf"))))
    return (attach(points, last, keys, time_col)
            .withColumn("is_train", F.struct(digest.alias("_h"), F.col(time_col).alias("_t")) > F.col("_last")).drop("_last"))


# Positions are listed in blocks of this many; a block is an array of 64-bit words.
BLOCK = 1 << 16
MAX_SHUFFLED = 1 << 28
TIME_RANGE_S = 90 * 86400


def _test_positions(sizes: DataFrame, seed: int, share: Fraction) -> DataFrame:
    """Which positions of a seeded shuffle are test points, for each series length: n_points, block, words."""

    def shuffle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n in (int(n) for batch in batches for n in batch["n_points"]):
            if n > MAX_SHUFFLED:
                raise ValueError(f"a series of {n} points is too long to shuffle; split it by hash order")
            order = np.random.RandomState(seed).permutation(n)
            test = np.zeros(-(-n // BLOCK) * BLOCK, bool)
            test[order[: -(-share.numerator * n // share.denominator)]] = True
            words = np.packbits(test, bitorder="little").view("<i8").reshape(-1, BLOCK // 64)
            yield pd.DataFrame({"n_points": n, "_block": range(len(words)), "_words": list(words)})

    return sizes.select("n_points").distinct().mapInPandas(shuffle, "n_points long, _block long, _words array<long>")


def permutation_split(points: DataFrame, keys=("tag_id",), time_col: str = "epoch_s",
                      seed: int = DEFAULT.split_seed, share: Fraction = DEFAULT.test_share) -> DataFrame:
    """Split unique points by a seeded shuffle of their numbers in time order, anew for each series.

    The shuffle is that of NumPy's ``RandomState``, whose first ``ceil(share * n)`` entries are the test
    points. It depends on a series' length alone, so it is made once for each length. A shuffle of n
    numbers takes 8 n bytes in one worker; a series beyond ``MAX_SHUFFLED`` points raises an error.
    """
    keys = list(keys)
    ranged = points.withColumns({"_b": F.floor(F.col(time_col) / TIME_RANGE_S), "_h": F.lit(0)})
    ranked = _rank(ranged, keys, time_col, share).withColumn("_block", F.floor((F.col("rank") - 1) / BLOCK))
    lengths = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"))
    test = cut_lineage(_test_positions(lengths, seed, share))
    place = F.pmod(F.col("rank") - 1, F.lit(BLOCK))
    word = F.get("_words", F.floor(place / 64).cast("int"))
    # A block holds 8 KB, so a broadcast stays under 40 MB.
    return (attach(ranked, test, ["n_points", "_block"], time_col, max_rows=5000)
            .withColumn("is_train", F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 0).drop("_block", "_words"))
