"""Distribution and relationship statistics as Spark aggregations.

Everything here is one or two aggregation passes that combine partial results
map-side; per-group figures needed by a second pass (quartiles before
whiskers, min/max before binning) are small frames of one row per group,
joined back by key. Global figures travel as scalar subqueries, which Spark
runs once and inlines as constants, so no row-by-row join is needed.

Exact quantiles use Spark's ``percentile`` (linear interpolation at position
``p * (n - 1)``), which keeps each group's distinct values in its buffer; the
``approx`` variants use ``percentile_approx``, whose buffer is a fixed-size
sketch, for groups too large for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolens.operators.quantiles import exact_quantiles
from immolens.session import materialize

#: Sketch accuracy of approximate quantiles: rank error at most n / 1000.
APPROX_ACCURACY = 1000


def scalar_row(one_row: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Fields of a one-row frame as constants for row-level expressions.

    The row travels as a single scalar subquery (one struct), which Spark runs
    once and inlines into the plan, instead of a join with every row.
    """
    packed = one_row.select(F.struct(*cols).alias("s")).scalar()
    return {c: packed.getField(c) for c in cols}


def quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
              by: Sequence[str] = (), exact: bool = True,
              materialized: bool = False) -> DataFrame:
    """Quantiles of ``col`` per group (NULLs ignored), plus ``n``, the group's row count.

    Exact quantiles come from :func:`immolens.operators.quantiles.exact_quantiles`
    (distributed beyond a group-size threshold); ``exact=False`` uses
    ``percentile_approx`` with a rank error of at most n / 1000.
    """
    if exact:
        return exact_quantiles(df, col, probs, names, by, input_materialized=materialized)
    arr = F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs],
                              APPROX_ACCURACY)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               *[arr.getItem(i).alias(n) for i, n in enumerate(names)])


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: non-NULL count, mean, sample deviation (NULL below two
    values), min, interpolated quartiles and max."""
    long = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value"))
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], ["column"],
                        input_materialized=True)
    return moments.join(q.drop("n"), on="column").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def box_stats(df: DataFrame, col: str, by: str, exact: bool = True) -> DataFrame:
    """Box-plot figures per group: n, quartiles, and whiskers at the furthest values
    within 1.5 IQR of the quartiles. Outliers are not removed from n."""
    groups = materialize(df.where(F.col(by).isNotNull()).select(by, F.col(col).cast("double").alias(col)))
    quarts = quantiles(groups, col, [0.25, 0.5, 0.75], ["q1", "median", "q3"], [by], exact,
                       materialized=True)
    x = F.col(col).cast("double")
    iqr = F.col("q3") - F.col("q1")
    whiskers = (groups.join(quarts.select(by, "q1", "q3"), on=by)
                .groupBy(by).agg(
                    F.min(F.when(x >= F.col("q1") - 1.5 * iqr, x)).alias("whisker_low"),
                    F.max(F.when(x <= F.col("q3") + 1.5 * iqr, x)).alias("whisker_high")))
    return quarts.join(whiskers, on=by).select(
        by, "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def bin_index(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """1-based equal-width bin of ``x`` over [lo, hi]; the top edge falls in the last bin.

    The raw index ``floor((x - lo) / width) + 1`` is corrected by one step when
    rounding puts a value on the wrong side of an edge computed as
    ``lo + b * width``, so counts agree with the published bin edges.
    """
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width).cast("int") + 1
    raw = F.least(F.greatest(raw, F.lit(1)), bins.cast("int"))
    lower = lo + (raw - 1) * width
    upper = F.when(raw == bins, hi).otherwise(lo + raw * width)
    fixed = (F.when(x < lower, raw - 1)
             .when((x >= upper) & (raw < bins), raw + 1)
             .otherwise(raw))
    return F.when(x.isNotNull() & (x >= lo) & (x <= hi), fixed)


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def histogram(df: DataFrame, col: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width counts from min to max (``bins`` bins, NULLs dropped; a single
    value is widened by 0.5 each way). Empty bins are kept; counts sum to n.

    Returns ``[by,] bin, bin_lo, bin_hi, count``.
    """
    keys = [by] if by else []
    values = materialize(
        df.select(*keys, F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull()))
    bounds = values.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi = _widened(F.col("lo"), F.col("hi"))
    bounds = bounds.select(*keys, lo.alias("lo"), hi.alias("hi"))
    return _count_into_bins(values, bounds, keys, F.lit(bins))


def _count_into_bins(values: DataFrame, bounds: DataFrame, keys: list[str],
                     bins: Column, bins_col: str | None = None) -> DataFrame:
    if bins_col is None:
        bounds = bounds.withColumn("k", bins)
    else:
        bounds = bounds.withColumnRenamed(bins_col, "k")
    if not keys:
        row = scalar_row(bounds, ["lo", "hi", "k"])
        # No values means no range, and then no bins.
        bounds = values.sparkSession.range(1).select(
            row["lo"].alias("lo"), row["hi"].alias("hi"), row["k"].alias("k")
        ).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    edges = bounds.select(*keys, "lo", "hi", "k",
                          F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))).alias("bin"))
    edges = edges.select(
        *keys, "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("k"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"))
    if keys:
        binned = values.join(bounds, on=keys)
    else:
        row = scalar_row(bounds, ["lo", "hi", "k"])
        binned = values.select("x", row["lo"].alias("lo"), row["hi"].alias("hi"),
                               row["k"].alias("k"))
    counted = (binned.select(*keys, bin_index(F.col("x"), F.col("lo"), F.col("hi"),
                                              F.col("k")).alias("bin"))
               .where(F.col("bin").isNotNull())
               .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    return (edges.join(counted, on=[*keys, "bin"], how="left")
            .select(*keys, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def auto_histogram(df: DataFrame, col: str, lo: float, hi: float,
                   max_bins: int = 10000) -> DataFrame:
    """Histogram over [lo, hi] with an automatic bin width.

    Width is the smaller of Freedman-Diaconis (``2 IQR / cbrt(n)``) and Sturges
    (``(max - min) / (log2(n) + 1)``), Sturges alone when the IQR is 0; the
    number of bins is ``ceil((hi - lo) / width)`` (1 when the width is 0 or
    undefined), at most ``max_bins``.
    """
    x = F.col(col).cast("double")
    values = materialize(df.select(x.alias("x")).where(F.col("x").between(lo, hi)))
    bounds = scalar_row(values.agg(F.min("x").alias("mn"), F.max("x").alias("mx")), ["mn", "mx"])
    stats = exact_quantiles(values, "x", [0.25, 0.75], ["q1", "q3"],
                            input_materialized=True).select(
        "n", "q1", "q3", bounds["mn"].alias("mn"), bounds["mx"].alias("mx"))
    sturges = (F.col("mx") - F.col("mn")) / (F.log2(F.col("n")) + 1)
    iqr = F.col("q3") - F.col("q1")
    fd = 2 * iqr / F.cbrt(F.col("n"))
    width = F.when(iqr == 0, sturges).otherwise(F.least(fd, sturges))
    k = F.when(width.isNull() | (width <= 0), F.lit(1)).otherwise(
        F.least(F.ceil(F.lit(float(hi - lo)) / width), F.lit(max_bins)))
    bounds = stats.select(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
                          k.cast("int").alias("k"))
    return _count_into_bins(values, bounds, [], None, bins_col="k")


def class_of(x: Column, lo: Column, hi: Column, classes: int) -> Column:
    """Equal-width class 1..classes of ``x`` over [lo, hi]; all values are class 1
    when lo = hi; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("int")).when(lo == hi, F.lit(1)).otherwise(
        bin_index(x, lo, hi, F.lit(classes)))


def map_classes(df: DataFrame, col: str, classes: int = 6, by: str | None = None,
                name: str = "value_class") -> DataFrame:
    """Add ``name``: equal-width class of ``col`` between its min and max, per ``by``."""
    df = materialize(df)
    if by is None:
        row = scalar_row(df.agg(F.min(col).cast("double").alias("lo"),
                                F.max(col).cast("double").alias("hi")), ["lo", "hi"])
        return df.withColumn(name, class_of(F.col(col).cast("double"), row["lo"], row["hi"],
                                            classes))
    stats = df.groupBy(by).agg(F.min(col).alias("__lo"), F.max(col).alias("__hi"))
    out = df.join(stats, on=by, how="left")
    return out.withColumn(name, class_of(F.col(col).cast("double"), F.col("__lo").cast("double"),
                                         F.col("__hi").cast("double"), classes)
                          ).drop("__lo", "__hi")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``cols`` (diagonal
    included), each over the rows where both values are present. r is NULL
    when fewer than two pairs exist or either column is constant over them.
    Empty when fewer than two columns are given."""
    cols = list(cols)
    if len(cols) < 2:
        spark = df.sparkSession
        return spark.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    x = {c: F.col(c).cast("double") for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        r = F.try_divide(F.regr_sxy(x[b], x[a]), F.sqrt(F.regr_sxx(x[b], x[a]) * F.regr_syy(x[b], x[a])))
        aggs += [r.alias(f"r{i}"), F.regr_count(x[b], x[a]).alias(f"n{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("n")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("n")))
    return wide.select(F.inline(F.array(*structs)))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of y on x over complete pairs: slope, intercept, r,
    r2, n and the slope's standard error (NULL below three pairs). Everything
    but n is NULL when x is constant or there are fewer than two pairs."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    s = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"),
               F.regr_syy(yc, xc).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"),
               F.regr_slope(yc, xc).alias("slope"), F.regr_intercept(yc, xc).alias("intercept"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0)
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    out = s.select(
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept")).alias("intercept"),
        F.when(defined, r).alias("r"),
        F.col("n"), F.col("sxx"), F.col("syy"), defined.alias("defined"))
    r2 = F.col("r") * F.col("r")
    stderr = F.when(F.col("defined") & (F.col("n") >= 3),
                    F.sqrt(F.try_divide((1 - r2) * F.col("syy"), F.col("sxx") * (F.col("n") - 2))))
    return out.select("slope", "intercept", "r", r2.alias("r2"),
                      F.col("n").cast("bigint").alias("n"), stderr.alias("stderr"))


def fitted_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """The least-squares line evaluated at ``points`` evenly spaced x from the
    smallest to the largest x of the complete pairs (last point exactly at the
    maximum). No rows when the fit is undefined."""
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = linear_fit(df, x, y)
    rng = complete.agg(F.min(F.col(x).cast("double")).alias("mn"),
                       F.max(F.col(x).cast("double")).alias("mx"))
    row = scalar_row(rng, ["mn", "mx"])
    both = fit.select("slope", "intercept", row["mn"].alias("mn"),
                      row["mx"].alias("mx")).where(F.col("slope").isNotNull())
    steps = points - 1
    pts = both.select("slope", "intercept", "mn", "mx",
                      F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("point"))
    xv = F.when(F.col("point") == steps, F.col("mx")).otherwise(
        F.col("mn") + F.col("point") * (F.col("mx") - F.col("mn")) / steps)
    return pts.select(F.col("point").cast("int").alias("point"), xv.alias("x"),
                      "slope", "intercept").select(
        "point", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"))


def value_bounds(df: DataFrame, col: str, lo_name: str = "min", hi_name: str = "max") -> DataFrame:
    """Global minimum and maximum in one row (NULL both when there is no value)."""
    return df.agg(F.min(col).alias(lo_name), F.max(col).alias(hi_name))


def stepped_bounds(df: DataFrame, col: str, step: int = 2_000_000) -> DataFrame:
    """Range rounded outward to multiples of ``step``: ``floor(min/step)*step`` and
    ``(floor(max/step)+1)*step`` -- an exact multiple still gains a step."""
    b = df.agg(F.min(col).alias("mn"), F.max(col).alias("mx"))
    return b.select((F.floor(F.col("mn") / step) * step).cast("bigint").alias("borne_min"),
                    ((F.floor(F.col("mx") / step) + 1) * step).cast("bigint").alias("borne_max"))
