"""Order-dependent operators on series that stay safe when one series holds most rows.

``previous_in_series`` and ``exact_percentiles`` both avoid a window or an aggregation buffer
that spans a whole series: a single sensor may hold a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_series(df: DataFrame, keys: list[str], order_col: str, bucket_width: int,
                       out: str = "prev") -> DataFrame:
    """Adds the previous value of ``order_col`` within each series (NULL for the first row).

    Rows are ranked inside ``(series, order_col // bucket_width)`` partitions. The first row
    of a bucket takes the maximum of the nearest earlier non-empty bucket, found by a window
    over the per-bucket maxima (one row per series and bucket).
    """
    b = F.floor(F.col(order_col) / bucket_width).cast("bigint")
    d = df.withColumn("_pb", b)
    inner = d.withColumn("_prev_in", F.lag(order_col).over(
        Window.partitionBy(*keys, "_pb").orderBy(order_col)))
    maxima = d.groupBy(*keys, "_pb").agg(F.max(order_col).alias("_bmax"))
    maxima = maxima.select(*keys, "_pb", F.lag("_bmax").over(
        Window.partitionBy(*keys).orderBy("_pb")).alias("_prev_bucket"))
    return (inner.join(maxima, [*keys, "_pb"])
            .withColumn(out, F.coalesce("_prev_in", "_prev_bucket"))
            .drop("_pb", "_prev_in", "_prev_bucket"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float],
                      names: list[str], accuracy: int = 100000) -> DataFrame:
    """Exact, linearly interpolated percentiles per group (the NumPy ``linear`` definition).

    Percentile q of sorted v_0..v_{n-1} is v_i + f (v_{i+1} - v_i) with i + f = q (n - 1).
    A bounded-memory sketch brackets each needed order statistic between two approximate
    quantiles; only the values inside the bracket (about ``4 n / accuracy`` per group) are
    ranked, offset by the count of values below the bracket. Groups whose bracket misses
    (never expected, as the sketch's rank error is bounded) fall back to an exact aggregate.
    Output: keys, n_values, and one column per name.
    """
    eps = 2.0 / accuracy
    probes = []
    for q in quantiles:
        probes += [max(q - eps, 0.0), min(q + eps, 1.0)]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(value, probes, accuracy).alias("_apx"))
    # 0-based ranks of the order statistics each quantile needs.
    need = []
    for k, q in enumerate(quantiles):
        pos = F.lit(q) * (F.col("n_values") - 1)
        lo_rank = F.floor(pos).cast("bigint")
        need.append((k, lo_rank, pos - lo_rank))
    stats = stats.select(*keys, "n_values", "_apx", *[
        r.alias(f"_i{k}") for k, r, _ in need], *[f.alias(f"_f{k}") for k, _, f in need])

    j = df.select(*keys, F.col(value).alias("_v")).join(stats, keys)
    counts = j.groupBy(*keys).agg(*[
        F.count(F.when(F.col("_v") < F.col("_apx")[2 * k], 1)).alias(f"_below{k}")
        for k in range(len(quantiles))])
    nq = len(quantiles)
    in_bracket = F.filter(F.sequence(F.lit(0), F.lit(nq - 1)),
                          lambda k: (F.col("_v") >= F.col("_apx")[2 * k]) & (F.col("_v") <= F.col("_apx")[2 * k + 1]))
    cand = j.select(*keys, "_v", F.explode(in_bracket).alias("_k"))
    cand = cand.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys, "_k").orderBy("_v")) - 1)
    below = counts.select(*keys, F.posexplode(F.array(*[F.col(f"_below{k}") for k in range(nq)]))
                          .alias("_k", "_below"))
    ranked = (cand.join(below, [*keys, "_k"])
              .withColumn("_rank", F.col("_rn") + F.col("_below")))
    picks = ranked.join(stats.select(*keys, "n_values", *[f"_i{k}" for k in range(nq)]), keys)
    i_k = F.element_at(F.array(*[F.col(f"_i{k}") for k in range(nq)]), F.col("_k") + 1)
    picks = picks.filter((F.col("_rank") == i_k) | (F.col("_rank") == i_k + 1))
    agg = picks.groupBy(*keys).agg(*[
        F.struct(
            F.max(F.when((F.col("_k") == k) & (F.col("_rank") == F.col(f"_i{k}")), F.col("_v"))).alias("lo"),
            F.max(F.when((F.col("_k") == k) & (F.col("_rank") == F.col(f"_i{k}") + 1), F.col("_v"))).alias("hi"),
        ).alias(f"_o{k}") for k in range(nq)])
    res = stats.join(agg, keys, "left")
    outs = []
    ok = F.lit(True)
    for k, name in enumerate(names):
        lo, hi, f = F.col(f"_o{k}.lo"), F.col(f"_o{k}.hi"), F.col(f"_f{k}")
        ok = ok & lo.isNotNull() & (hi.isNotNull() | (f == 0))
        outs.append(F.when(f == 0, lo).otherwise(lo + f * (hi - lo)).alias(name))
    res = res.select(*keys, "n_values", *outs, ok.alias("_ok"))
    good = res.filter("_ok").drop("_ok")
    missing = res.filter(~F.col("_ok")).select(*keys)
    fallback = (df.join(missing, keys, "left_semi").groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n_values"),
                     *[F.percentile(value, F.lit(q)).alias(n) for q, n in zip(quantiles, names)]))
    return good.unionByName(fallback)
