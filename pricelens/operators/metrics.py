"""Daily metrics over a price panel: returns, rolling risk, benchmark correlation and relative performance.

The panel holds at most one row per (date, asset_symbol).  Every statistic is
taken over each asset's own rows in date order, and an N-row window means N
rows, never N calendar days, so calendar gaps are never filled.  The panel is
shuffled once by asset; one asset contributes at most one row per calendar
day, so no window partition can outgrow the calendar however large the data.

``segment_cols`` optionally restarts every window inside an asset, for
example per backfill range, so several independent ranges are computed in one
pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.config import min_periods
from pricelens.operators.joins import sized_broadcast


def _by(segment_cols: Sequence[str]) -> list[str]:
    return ["asset_symbol", *segment_cols]


def _ordered(segment_cols: Sequence[str]):
    return Window.partitionBy(*_by(segment_cols)).orderBy("date")


def _ratio_return(price: Column, earlier: Column) -> Column:
    return F.try_divide(price, earlier) - F.lit(1.0)


def daily_returns(panel: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``daily_return`` = price / previous row's price - 1; null on each asset's first row."""
    w = _ordered(segment_cols)
    return panel.withColumn("daily_return", _ratio_return(F.col("price"), F.lag("price").over(w)))


def rolling_returns(
    panel: DataFrame, windows: Sequence[int] = config.RETURN_WINDOWS, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``r{w}d`` = price / price w rows earlier - 1; null with fewer than w earlier rows."""
    w = _ordered(segment_cols)
    return panel.withColumns({f"r{n}d": _ratio_return(F.col("price"), F.lag("price", n).over(w)) for n in windows})


def _frame_steps(windows: Sequence[int]) -> list[tuple[int, int]]:
    """How to build frames of these lengths from shorter ones: (length, length of the later part), shortest first.

    Each frame doubles the longest one before it as often as it fits, and the
    rest comes from frames that exist already: 13 steps give 30, 90 and 365 rows.
    """
    known, steps = [1], []
    for n in sorted(set(windows) - {1}):
        length = max(k for k in known if k <= n)
        while length < n:
            later = max(k for k in known if k <= min(length, n - length))
            length += later
            steps.append((length, later))
            known.append(length)
    return steps


class _TrailingStats:
    """Counts, spread and co-movement over trailing frames of rows, linear in the rows.

    Spark evaluates a sliding frame by re-aggregating every row's frame, which
    costs rows x window.  Here a frame is merged from two shorter ones that lie
    side by side: the one that ends at this row, and the one that ends where it
    starts, which a lag fetches.  All frames share one sort.  Nothing outside
    the frame enters a result, and nothing is subtracted from a longer sum, so a
    spike leaves no rounding behind once it has left the frame.

    ``groups`` are lists of columns; only rows where none of a group is null count for it.
    A frame of n rows is held in columns ``_{n}_count_x``, ``_{n}_mean_x`` and
    ``_{n}_dev_x_y``, the summed products of deviations from the means.  Equal
    values merge without rounding, so a flat frame has deviations of exactly 0.
    """

    def __init__(self, groups: Sequence[Sequence[str]], segment_cols: Sequence[str]):
        self.groups, self.ordered = groups, _ordered(segment_cols)

    def _of_row(self) -> dict[str, str]:
        fields = {}
        for group in self.groups:
            complete = " and ".join(f"{c} is not null" for c in group)
            fields[f"count_{group[0]}"] = f"if({complete}, 1d, 0d)"
            for i, c in enumerate(group):
                fields[f"mean_{c}"] = f"if({complete}, {c}, null)"
                fields |= {f"dev_{c}_{d}": "0d" for d in group[i:]}
        return fields

    def _merged(self, late: str) -> dict[str, str]:
        """The frame ``late`` together with the one before it, whose columns start with ``_early``."""
        fields = {}
        for group in self.groups:
            n, more = (f"{frame}_count_{group[0]}" for frame in (late, "_early"))
            fields[f"count_{group[0]}"] = f"{n} + coalesce({more}, 0d)"
            share = f"try_divide({more}, {n} + {more})"
            apart = {c: f"(_early_mean_{c} - {late}_mean_{c})" for c in group}
            for i, c in enumerate(group):
                fields[f"mean_{c}"] = f"coalesce({late}_mean_{c} + {apart[c]} * {share}, {late}_mean_{c}, _early_mean_{c})"
                for d in group[i:]:
                    dev = f"dev_{c}_{d}"
                    fields[dev] = f"{late}_{dev} + coalesce(_early_{dev}, 0d) + coalesce({apart[c]} * {apart[d]} * {n} * {share}, 0d)"
        return fields

    def attach(self, df: DataFrame, windows: Sequence[int]) -> DataFrame:
        """Add the columns of the trailing frames of every window."""
        fields = self._of_row()
        df = df.withColumns({f"_1_{name}": F.expr(value) for name, value in fields.items()})
        for length, later in _frame_steps(windows):
            df = df.withColumns({f"_early_{f}": F.lag(f"_{length - later}_{f}", later).over(self.ordered) for f in fields})
            df = df.withColumns({f"_{length}_{name}": F.expr(value) for name, value in self._merged(f"_{later}").items()})
        return df


def _volatilities(windows: Sequence[int]) -> dict[str, Column]:
    cols = {}
    for n in windows:
        count = F.col(f"_{n}_count_daily_return")
        cols[f"vol_{n}d"] = F.when(count >= min_periods(n), F.sqrt(F.try_divide(f"_{n}_dev_daily_return_daily_return", count - 1)))
    return cols


def _correlations(windows: Sequence[int]) -> dict[str, Column]:
    cols = {}
    for n in windows:
        x, y = F.col(f"_{n}_dev__x__x"), F.col(f"_{n}_dev__y__y")
        defined = (F.col(f"_{n}_count__x") >= min_periods(n)) & (x > 0) & (y > 0)
        cols[f"corr_btc_{n}d"] = F.when(defined, F.try_divide(F.col(f"_{n}_dev__x__y"), F.sqrt(x) * F.sqrt(y)))
    return cols


def _pair() -> dict[str, Column]:
    """The returns that correlation compares, under names of their own because only complete pairs count."""
    return {"_x": F.col("daily_return"), "_y": F.col("btc_return")}


def rolling_volatility(
    returns: DataFrame, windows: Sequence[int] = config.RISK_WINDOWS, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``vol_{w}d``: sample standard deviation of the non-null daily returns in the trailing w rows.

    Null while the frame holds fewer than max(5, w div 6) returns; not
    annualized.  A frame whose returns are all equal gives exactly 0.  The cost
    does not grow with the window (see ``_TrailingStats``).
    """
    staged = _TrailingStats([["daily_return"]], segment_cols).attach(returns, windows)
    return staged.select(*returns.columns, *[c.alias(name) for name, c in _volatilities(windows).items()])


def rolling_correlation(
    aligned: DataFrame, windows: Sequence[int] = config.RISK_WINDOWS, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``corr_btc_{w}d``: Pearson correlation of daily_return and btc_return over the trailing w rows.

    Only complete pairs count.  Null with fewer than max(5, w div 6) pairs or
    when either side has zero variance (a pegged series always does).  No
    clamping, so rounding may give slightly above 1.  The cost does not grow
    with the window (see ``_TrailingStats``).
    """
    pairs = aligned.withColumns(_pair())
    staged = _TrailingStats([["_x", "_y"]], segment_cols).attach(pairs, windows)
    return staged.select(*aligned.columns, *[c.alias(name) for name, c in _correlations(windows).items()])


def rolling_risk(
    aligned: DataFrame, windows: Sequence[int] = config.RISK_WINDOWS, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``rolling_volatility`` and ``rolling_correlation``, from the same frames."""
    staged = _TrailingStats([["daily_return"], ["_x", "_y"]], segment_cols).attach(aligned.withColumns(_pair()), windows)
    risk = _volatilities(windows) | _correlations(windows)
    return staged.select(*aligned.columns, *[c.alias(name) for name, c in risk.items()])


def benchmark_series(
    panel: DataFrame,
    benchmark: str = config.BENCHMARK,
    windows: Sequence[int] = config.RETURN_WINDOWS,
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """The benchmark's own daily and trailing returns by date: (date, segments..., btc_return, btc_r{w}d).

    It is filtered from the panel before any window, so the filter reaches the
    scan and the branch stays one asset long: at most one row per calendar day.
    """
    bench = panel.where(F.col("asset_symbol") == F.lit(benchmark))
    bench = rolling_returns(daily_returns(bench, segment_cols), windows, segment_cols)
    return bench.select(
        "date",
        *segment_cols,
        F.col("daily_return").alias("btc_return"),
        *[F.col(f"r{n}d").alias(f"btc_r{n}d") for n in windows],
    )


def attach_benchmark(df: DataFrame, bench: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Left-join the benchmark's same-date values; never filled from other dates.

    The benchmark side is one row per date, checked by count before it is
    broadcast, so the panel keeps its partitioning and sort order across the join.
    """
    return df.join(sized_broadcast(bench, keep=True), ["date", *segment_cols], "left")


def benchmark_align(
    panel: DataFrame, benchmark: str = config.BENCHMARK, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """(date, asset_symbol, daily_return, btc_return) for every panel row."""
    bench = benchmark_series(panel, benchmark, (), segment_cols).select("date", *segment_cols, "btc_return")
    returns = daily_returns(panel, segment_cols)
    return attach_benchmark(returns, bench, segment_cols).select("date", "asset_symbol", "daily_return", "btc_return")


def relative_performance(
    panel: DataFrame,
    benchmark: str = config.BENCHMARK,
    windows: Sequence[int] = config.RETURN_WINDOWS,
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """``rel_r{w}d`` = r{w}d minus the benchmark's r{w}d on the same date; a difference, not a ratio."""
    bench = benchmark_series(panel, benchmark, windows, segment_cols).drop("btc_return")
    rets = rolling_returns(panel, windows, segment_cols)
    joined = attach_benchmark(rets, bench, segment_cols)
    rel = {f"rel_r{n}d": F.col(f"r{n}d") - F.col(f"btc_r{n}d") for n in windows}
    return joined.withColumns(rel).select(
        "date", "asset_symbol", *[f"r{n}d" for n in windows], *[f"rel_r{n}d" for n in windows]
    )


def build_metrics(
    panel: DataFrame,
    benchmark: str = config.BENCHMARK,
    return_windows: Sequence[int] = config.RETURN_WINDOWS,
    risk_windows: Sequence[int] = config.RISK_WINDOWS,
    segment_cols: Sequence[str] = (),
    other_cols: Sequence[str] = (),
) -> DataFrame:
    """The 21-column daily metrics table of a panel, followed by ``segment_cols`` and ``other_cols`` of the panel.

    Everything comes from one sort per asset: the benchmark's values join by
    date through a checked broadcast, which keeps the panel's partitioning and order.
    Results do not depend on input order or partitioning.  Windows see only the
    rows given: filter the panel to a range before calling, and the first rows
    of that range have no warm-up.
    """
    base = panel.select("date", "asset_symbol", "price", *segment_cols, *other_cols)
    df = rolling_returns(daily_returns(base, segment_cols), return_windows, segment_cols)
    bench = benchmark_series(base, benchmark, return_windows, segment_cols)
    df = attach_benchmark(df, bench, segment_cols)
    df = rolling_risk(df, risk_windows, segment_cols)
    df = df.withColumns({f"rel_r{n}d": F.col(f"r{n}d") - F.col(f"btc_r{n}d") for n in return_windows})
    return df.select(
        "date",
        "asset_symbol",
        "price",
        "daily_return",
        *[f"r{n}d" for n in return_windows],
        *[f"vol_{n}d" for n in risk_windows],
        "btc_return",
        *[f"corr_btc_{n}d" for n in risk_windows],
        *[f"rel_r{n}d" for n in return_windows],
        *segment_cols,
        *other_cols,
    )


def _with_newest_change(rows: DataFrame, changed: DataFrame, backs: Sequence[int]) -> DataFrame:
    """Add ``_changed``, the newest date up to this one on which the asset's price changed, and ``_back{n}``, the date n rows back."""
    ordered = _ordered(())
    rows = rows.withColumns({f"_back{n}": F.lag("date", n).over(ordered) for n in backs}).withColumn("_is_row", F.lit(True))
    marks = changed.select("date", "asset_symbol", F.col("date").alias("_changed"))
    both = rows.unionByName(marks, allowMissingColumns=True)
    return both.withColumn("_changed", F.max("_changed").over(ordered)).where("_is_row").drop("_is_row")


def _within(change: Column, back: Column) -> Column:
    """Whether a frame that starts at the date ``back`` (null: before the first row) holds the change."""
    return change.isNotNull() & (back.isNull() | (change >= back))


def rebuild_metrics(
    panel: DataFrame,
    changed: DataFrame,
    benchmark: str = config.BENCHMARK,
    return_windows: Sequence[int] = config.RETURN_WINDOWS,
    risk_windows: Sequence[int] = config.RISK_WINDOWS,
) -> DataFrame:
    """The rows of ``build_metrics(panel)`` that changed prices can alter.

    ``changed`` names the (date, asset_symbol) of every price that changed,
    appeared or went; it is read several times.  A price reaches the rows of its
    asset up to the longest window on.  One of the benchmark also reaches other
    assets: where a frame holds a day whose benchmark return changed, and on days
    whose trailing benchmark returns changed.  Only these rows and the history
    of their windows are computed.
    """
    reach = max(*return_windows, *risk_windows)
    is_benchmark = F.col("asset_symbol") == F.lit(benchmark)
    bench_changed = changed.where(is_benchmark)
    if bench_changed.isEmpty():
        names = changed.select("asset_symbol").union(panel.sparkSession.createDataFrame([(benchmark,)], "asset_symbol string"))
        panel = panel.join(names.distinct(), "asset_symbol", "left_semi")

    # Days on which benchmark values changed, and among them those of its daily return: calendar days at most.
    bench = _with_newest_change(panel.where(is_benchmark), bench_changed, (1, reach))
    returned = F.when(_within(F.col("_changed"), F.col("_back1")), F.col("date"))
    days = bench.where(_within(F.col("_changed"), F.col(f"_back{reach}"))).select("date", returned.alias("_returned"))
    days = days.union(bench_changed.select("date", "date")).groupBy("date").agg(F.max("_returned").alias("_returned"))
    calendar = panel.select("date").distinct().join(days.withColumn("_bench_altered", F.lit(True)), "date", "full")
    calendar = calendar.select("date", "_bench_altered", F.max("_returned").over(Window.orderBy("date")).alias("_bench_changed"))

    rows = _with_newest_change(panel, changed, (reach,)).join(sized_broadcast(calendar, keep=True), "date", "left")
    back = F.col(f"_back{reach}")
    altered = _within(F.col("_changed"), back) | _within(F.col("_bench_changed"), back) | F.coalesce("_bench_altered", F.lit(False))
    rows = rows.withColumns({"_altered": altered, "_row": F.row_number().over(_ordered(()))})
    asset = Window.partitionBy("asset_symbol")
    first, last = (f(F.when(F.col("_altered"), F.col("_row"))).over(asset) for f in (F.min, F.max))
    rows = rows.withColumns({"_first": first, "_last": last})
    needed = F.col("_row").between(F.col("_first") - reach, F.col("_last")) | is_benchmark
    table = build_metrics(rows.where(needed), benchmark, return_windows, risk_windows, other_cols=["_altered"])
    return table.where("_altered").drop("_altered")


def recent_rows(
    panel: DataFrame,
    benchmark: str = config.BENCHMARK,
    windows: Sequence[int] = (*config.RETURN_WINDOWS, *config.RISK_WINDOWS),
) -> DataFrame:
    """The rows that the metrics of each asset's last day depend on.

    These are its last rows, one more than the longest window, and the whole
    benchmark, which sparse assets meet on older dates.
    """
    newest_first = Window.partitionBy("asset_symbol").orderBy(F.col("date").desc())
    needed = (F.col("_back") <= max(windows) + 1) | (F.col("asset_symbol") == F.lit(benchmark))
    return panel.withColumn("_back", F.row_number().over(newest_first)).where(needed).drop("_back")
