"""Statistics over columns, computed in single aggregation passes: standardization, pairwise
correlation, exact quantiles by distributed rank, equal-width histograms and kernel density."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import with_global_rank
from tessera.session import ship_package


def _present(c: str) -> Column:
    """The value as double, NaN treated as missing."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by (x - mean) / population sd (an sd of 0 counts as 1).

    The means and deviations are one aggregate row, collected as model parameters and applied
    as literals, so scaling is a narrow projection with no join."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    scaled = {}
    for i, c in enumerate(cols):
        sd = stats[f"s{i}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        scaled[c] = ((F.col(c).cast("double") - F.lit(stats[f"m{i}"])) / F.lit(sd))
    return df.withColumns(scaled)


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in long form (column_a, column_b,
    correlation), over rows where both values are present (NaN is missing). Null with fewer than
    two such rows or a column constant on them.

    Each task accumulates, with NumPy, the pairwise-complete counts, sums, sums of squares and
    cross products of mean-shifted values (plus minima and maxima, to recognise constants) and
    emits one small row per pair; the per-task rows are summed by a tiny aggregation."""
    ship_package(df.sparkSession)
    k = len(cols)
    sel = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = sel.agg(*[F.avg(_present(f"c{i}")).alias(f"m{i}") for i in range(k)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(k)])

    def partial(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        mn = np.full((k, k), np.inf); mx = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(np.float64)
            xs = np.where(m, x - shift, 0.0)
            n += mf.T @ mf
            sx += xs.T @ mf                      # [i, j]: sum of x_i where j is present too
            sxx += (xs * xs).T @ mf
            sxy += xs.T @ xs
            for j in range(k):
                rows = m[:, j]
                if rows.any():
                    sub = np.where(m[rows], x[rows], np.nan)
                    mn[:, j] = np.fmin(mn[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), 0))
                    mx[:, j] = np.fmax(mx[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), 0))
        ii, jj = np.meshgrid(range(k), range(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "sx": sx.ravel(),
                            "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(),
                            "sxy": sxy.ravel(), "mn": mn.ravel(), "mx": mx.ravel(),
                            "mny": mn.T.ravel(), "mxy": mx.T.ravel()})
    schema = ("i int, j int, n double, sx double, sy double, sxx double, syy double, "
              "sxy double, mn double, mx double, mny double, mxy double")
    sums = (sel.mapInPandas(partial, schema).groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                 F.min("mn").alias("mn"), F.max("mx").alias("mx"),
                 F.min("mny").alias("mny"), F.max("mxy").alias("mxy")))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    vx = F.col("sxx") - sx * sx / n
    vy = F.col("syy") - sy * sy / n
    cov = F.col("sxy") - sx * sy / n
    ok = (n >= 2) & (F.col("mn") < F.col("mx")) & (F.col("mny") < F.col("mxy"))
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(names[F.col("i")].alias("column_a"), names[F.col("j")].alias("column_b"),
                       F.when(ok, value).cast("double").alias("correlation"))


def exact_quantiles(df: DataFrame, c: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics (as NumPy's default).

    The column is sorted by a distributed range sort and numbered by per-partition offsets; only
    the two order statistics around each quantile are collected."""
    vals = df.select(F.col(c).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    wanted: dict[float, tuple[int, int, float]] = {}
    for p in probs:
        h = (n - 1) * p
        lo = math.floor(h)
        wanted[p] = (lo + 1, min(lo + 2, n), h - lo)
    positions = sorted({i for lo, hi, _ in wanted.values() for i in (lo, hi)})
    ranked = with_global_rank(vals.orderBy("v"), "pos")
    got = {r["pos"]: r["v"] for r in ranked.where(F.col("pos").isin(positions)).collect()}
    return [got[lo] + frac * (got[hi] - got[lo]) for lo, hi, frac in wanted.values()]


def auto_bin_count(n: int, lo: float, hi: float, iqr: float) -> int:
    """Bins of the automatic rule: width = min(Sturges, Freedman-Diaconis), Sturges alone when
    the IQR is 0; bins = ceil(range / width), at least 1."""
    span = hi - lo
    if n == 0 or span <= 0:
        return 1
    sturges = span / (math.log2(n) + 1.0)
    width = sturges if iqr <= 0 else min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil(span / width))


def histogram(df: DataFrame, c: str) -> DataFrame:
    """Equal-width histogram of ``c`` with the automatic bin count: one row per bin (empty ones
    too) with bin (1-based), lower, upper, count; the maximum falls in the last bin."""
    spark = df.sparkSession
    stats = df.agg(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    q1, q3 = exact_quantiles(df, c, [0.25, 0.75])
    bins = auto_bin_count(n, lo, hi, q3 - q1)
    span = hi - lo
    step = span / bins if span > 0 else 1.0
    raw = F.floor((F.col(c) - F.lit(lo)) / F.lit(step)).cast("int") if span > 0 else F.lit(0)
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    counts = df.where(F.col(c).isNotNull()).groupBy((idx + 1).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(step)).alias("lower"),
        F.when(F.col("id") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(step))
        .alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long")
                    .alias("count"))
            .orderBy("bin"))


def gaussian_kde(df: DataFrame, c: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min - 3h to max + 3h, with
    bandwidth h = sample sd * n^(-1/5). Every task adds up, with NumPy in row chunks, its rows'
    kernel values at each grid point and emits ``points`` partial sums; a small aggregation adds
    them. No row-by-grid table is materialized."""
    spark = df.sparkSession
    ship_package(spark)
    s = df.agg(F.count(c).alias("n"), F.stddev_samp(c).alias("sd"), F.min(c).alias("lo"),
               F.max(c).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    if not n or not sd:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-0.2)
    grid = np.linspace(lo - 3 * h, hi + 3 * h, points)

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            r = pdf.iloc[:, 0].to_numpy(dtype=np.float64, na_value=np.nan)
            r = r[~np.isnan(r)]
            for i in range(0, len(r), 4096):
                z = (grid[None, :] - r[i:i + 4096, None]) / h
                acc += np.exp(-0.5 * z * z).sum(0)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "s": acc})
    sums = (df.select(F.col(c).cast("double")).mapInPandas(partial, "point int, s double")
            .groupBy("point").agg(F.sum("s").alias("s")))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    xs = F.element_at(F.array(*[F.lit(float(x)) for x in grid]), F.col("point"))
    return sums.select("point", xs.alias("x"),
                       (F.col("s") * F.lit(norm)).alias("density")).orderBy("point")
