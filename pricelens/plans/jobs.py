"""Jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas, and returns the result as a lazy DataFrame.  Jobs whose
purpose includes an output file write it into a fresh run folder inside the
session's checkpoint folder before returning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import calendar_attributes as _calendar_attributes
from pricelens.operators import cleaning, findings, ingest, investments, lines, metrics, quality, reports, ticks
from pricelens.operators.joins import spread_by
from pricelens.session import materialize, run_folder, scratch
from pricelens.sources import payloads as payload_parser
from pricelens.sources import series
from pricelens.sources.sinks import write_parquet, write_report_csv, write_text_lines
from pricelens.sources.tables import crypto_source, read_table
from pricelens.operators.reports import horizon_order


# ---------------------------------------------------------------- ingestion


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_parser.parsed_payloads(read_table(spark, tables_dir, "payloads"))


def payload_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads that cannot be normalized, with the first failing reason."""
    return payload_parser.payload_rejects(_parsed(spark, tables_dir))


def bars_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily close row per bar of the accepted bars payloads."""
    return payload_parser.bars_rows(_parsed(spark, tables_dir)).drop("kind")


def chart_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One closing price per payload and UTC day of the accepted chart payloads."""
    return payload_parser.chart_rows(_parsed(spark, tables_dir), crypto_source(spark, tables_dir)).drop("pos")


def bars_close_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar as a timestamped close price, nothing dropped."""
    return payload_parser.bars_close_prices(_parsed(spark, tables_dir))


def dropped_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars and chart points that normalization drops for their price."""
    return payload_parser.dropped_points(_parsed(spark, tables_dir))


def constant_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pegged series at 1.0 over the fetched range."""
    return series.constant_series(read_table(spark, tables_dir, "payloads"))


def relabel_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX bars rows with the pair ticker replaced by the catalog's currency symbol."""
    fx = payload_parser.bars_rows(_parsed(spark, tables_dir)).where(F.col("kind") == "fx").drop("kind")
    return ingest.relabel_fx(fx, read_table(spark, tables_dir, "asset_catalog"))


def ingest_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw price batch of all payloads; rejects go to quarantine, the batch to the raw layer."""
    out = out_dir or run_folder(spark, "ingest")
    payloads = read_table(spark, tables_dir, "payloads")
    catalog = read_table(spark, tables_dir, "asset_catalog")
    batch, parsed = ingest.ingest_payloads(payloads, catalog, with_parsed=True, chart_source=crypto_source(spark, tables_dir))
    write_parquet(payload_parser.payload_rejects(parsed), f"{out}/quarantine/payloads")
    bounds = payloads.agg(F.min("range_start"), F.max("range_end")).first()
    path = f"{out}/raw/prices_{bounds[0]}_{bounds[1]}"
    write_parquet(batch, path)
    return spark.read.schema(batch.schema).parquet(path)


def daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes of the intraday tick table."""
    return ticks.daily_close(read_table(spark, tables_dir, "price_ticks"), crypto_source(spark, tables_dir))


# ---------------------------------------------------------------- quality and cleaning


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_prices")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per checked column of the raw layer."""
    return quality.null_counts(_raw(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose day and asset occur more than once."""
    return quality.duplicate_rows(_raw(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days missing inside each symbol's observed range."""
    return quality.missing_days(_raw(spark, tables_dir))


def non_positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a zero or negative price."""
    return quality.non_positive_prices(_raw(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five quality counts; writes them and the missing-days table as headed CSV files."""
    out = out_dir or run_folder(spark, "quality")
    raw = _raw(spark, tables_dir)
    report = quality.quality_report(raw)
    write_report_csv(report, f"{out}/data_quality_report", [F.col("metric_order")], ["metric", "value"])
    gaps = quality.missing_days(raw)
    write_report_csv(gaps, f"{out}/missing_days_by_asset", [F.col("missing_days").desc(), F.col("asset_symbol")])
    return report.select("metric", "value")


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-landed raw row per day and asset."""
    return cleaning.dedup_keep_last(_raw(spark, tables_dir))


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid price per day and asset."""
    return cleaning.clean_prices(_raw(spark, tables_dir))


def rejected_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, with the reason."""
    return cleaning.rejected_price_rows(_raw(spark, tables_dir))


def price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose price was landed with different values."""
    return cleaning.price_revisions(_raw(spark, tables_dir))


def unmapped_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned symbols missing from the catalog."""
    return cleaning.unmapped_symbols(_panel(spark, tables_dir), read_table(spark, tables_dir, "asset_catalog"))


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-dimension rows for every cleaned date."""
    return _calendar_attributes(_panel(spark, tables_dir).select("date").distinct())


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer closes whose return is far outside the asset's recent volatility."""
    return findings.return_outliers(_raw(spark, tables_dir))


def stale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of identical closes in the backup feed, a sign that it is stuck."""
    return findings.stale_prices(read_table(spark, tables_dir, "feed_closes"))


def close_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the raw layer, payloads, ticks and the backup feed disagree about a close."""
    batch, _ = ingest.raw_batch(read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "asset_catalog"))
    return findings.close_reconciliation(
        {
            "raw_close": _panel(spark, tables_dir),
            "payload_close": cleaning.panel(batch, "arrival_key"),
            "tick_close": ticks.daily_close(read_table(spark, tables_dir, "price_ticks")).where(cleaning.valid_price()),
            "feed_close": cleaning.panel(read_table(spark, tables_dir, "feed_closes")),
        }
    )


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed row, per landing run."""
    return findings.landing_audit(_raw(spark, tables_dir), read_table(spark, tables_dir, "asset_catalog"))


# ---------------------------------------------------------------- metrics


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return cleaning.panel(spread_by(raw.where(F.col("date").isNotNull()), cleaning.KEY, counted=raw))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = spread_by(_panel(spark, tables_dir), ["asset_symbol"], counted=_raw(spark, tables_dir))
    return metrics.build_metrics(panel)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day simple returns per asset."""
    return metrics.daily_returns(_panel(spark, tables_dir))


def rolling_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7- to 365-row returns per asset."""
    return metrics.rolling_returns(_panel(spark, tables_dir)).drop("price")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing sample volatility of daily returns."""
    vol = metrics.rolling_volatility(metrics.daily_returns(_panel(spark, tables_dir)))
    return vol.select("date", "asset_symbol", "vol_30d", "vol_90d", "vol_365d")


def rolling_volatility_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing volatility for jobs that accept an approximation; the exact one is linear too, so it serves both."""
    return rolling_volatility(spark, tables_dir)


def benchmark_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asset's daily return beside the benchmark's same-day return."""
    return metrics.benchmark_align(_panel(spark, tables_dir))


def rolling_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing correlation of each asset's returns with the benchmark's."""
    panel = _panel(spark, tables_dir)
    aligned = metrics.benchmark_align(panel)
    corr = metrics.rolling_correlation(aligned)
    return corr.select("date", "asset_symbol", "btc_return", "corr_btc_30d", "corr_btc_90d", "corr_btc_365d")


def relative_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing returns beside their difference from the benchmark's."""
    return metrics.relative_performance(_panel(spark, tables_dir))


def build_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full 21-column daily metrics table of the cleaned panel."""
    return _metrics(spark, tables_dir)


# ---------------------------------------------------------------- reports


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics rows of the single latest date."""
    panel = materialize(_panel(spark, tables_dir))
    return reports.latest_snapshot(metrics.build_metrics(metrics.recent_rows(panel)), panel)


def latest_valid_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per horizon and asset, the latest day with defined return and relative return."""
    return reports.latest_valid_per_asset(_metrics(spark, tables_dir))


def _best_worst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_worst_vs_benchmark(reports.latest_valid_per_asset(_metrics(spark, tables_dir)))


def best_worst_vs_benchmark(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best and worst asset against the benchmark per horizon; writes the headed summary CSV."""
    out = out_dir or run_folder(spark, "summary")
    summary = materialize(_best_worst(spark, tables_dir))
    write_report_csv(summary, f"{out}/summary_metrics", [horizon_order()])
    return summary


def _snapshot(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    # The narrow panel is kept for the latest-date scalar and the metrics; the
    # snapshot (one row per asset) is kept for a ranking's two passes.  Only
    # one measure's columns are selected, so the others are never computed.
    panel = materialize(_panel(spark, tables_dir))
    snapshot = reports.latest_snapshot(metrics.build_metrics(metrics.recent_rows(panel)), panel)
    return materialize(snapshot.select("date", "asset_symbol", *[c for c in snapshot.columns if c.startswith(measure)]))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot ranked by 30-row volatility."""
    return reports.volatility_ranking(_snapshot(spark, tables_dir, "vol_"))


def correlation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot ranked by 30-row benchmark correlation."""
    return reports.correlation_ranking(_snapshot(spark, tables_dir, "corr_btc_"))


def volatility_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the benchmark or the fiat basket was more volatile on the latest day."""
    return reports.volatility_verdict(_snapshot(spark, tables_dir, "vol_"))


# ---------------------------------------------------------------- investments


def asof_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scenario's buy and sell prices by as-of lookup."""
    from pricelens.operators.asof import asof_prices as lookup

    priced = lookup(read_table(spark, tables_dir, "scenarios"), materialize(_panel(spark, tables_dir)))
    return priced.select("scenario_id", "asset_symbol", "buy_date", "buy_price", "sell_date", "sell_price")


def investment_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scenario's investment value."""
    return investments.investment_value(read_table(spark, tables_dir, "scenarios"), materialize(_panel(spark, tables_dir)))


def investment_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scenarios valued together, day by day."""
    return investments.investment_book(read_table(spark, tables_dir, "scenarios"), materialize(_panel(spark, tables_dir)))


def one_year_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 invested in each asset one year before the panel's latest day."""
    return investments.one_year_value(materialize(_panel(spark, tables_dir)))


def first_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's first price in every calendar month."""
    return investments.first_of_month(_panel(spark, tables_dir))


def dca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buying of 100 of the benchmark."""
    return investments.dca(_panel(spark, tables_dir))


def dca_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buying of 100 for every asset."""
    return investments.dca_per_asset(_panel(spark, tables_dir))


def dca_vs_lump_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buying of the benchmark beside a fixed lump sum."""
    return investments.dca_vs_lump_sum(_panel(spark, tables_dir))


# ---------------------------------------------------------------- report lines


def outperformance_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-horizon best and worst results as report lines."""
    return lines.outperformance_lines(materialize(_best_worst(spark, tables_dir)))


def investment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-year value of 1,000 in the benchmark as a report line."""
    panel = materialize(_panel(spark, tables_dir))
    return lines.investment_lines(investments.one_year_value(panel), panel)


def dca_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly buying versus the lump sum as report lines."""
    return lines.dca_lines(investments.dca_vs_lump_sum(_panel(spark, tables_dir)))


def volatility_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volatility verdict as report lines."""
    return lines.volatility_lines(reports.volatility_verdict(_snapshot(spark, tables_dir, "vol_")))


def correlation_appendix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest benchmark correlations as report lines."""
    return lines.correlation_appendix(reports.correlation_ranking(_snapshot(spark, tables_dir, "corr_btc_")))


def written_analysis(
    panel: DataFrame, metrics_df: DataFrame, keep: Callable[[DataFrame], DataFrame], recent: DataFrame | None = None
) -> DataFrame:
    """All five parts of the written analysis over one panel (read several times) and its metrics.

    ``recent`` may hold the metrics of each asset's last day alone; the snapshot then
    comes from there, and of ``metrics_df`` only the returns are computed.  ``keep`` stores the small results that several lines come from, so that each is computed once.
    """
    snapshot = keep(reports.latest_snapshot(metrics_df if recent is None else recent, panel))
    best_worst = keep(reports.best_worst_vs_benchmark(reports.latest_valid_per_asset(metrics_df)))
    return lines.analysis_report(
        lines.outperformance_lines(best_worst),
        lines.investment_lines(investments.one_year_value(panel), panel),
        lines.dca_lines(investments.dca_vs_lump_sum(panel)),
        lines.volatility_lines(reports.volatility_verdict(snapshot)),
        lines.correlation_appendix(reports.correlation_ranking(snapshot)),
    )


def analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The written analysis as numbered lines, also written as one Markdown text file."""
    out = out_dir or run_folder(spark, "analysis")
    with scratch(spark) as keep:
        panel = keep(_panel(spark, tables_dir))
        by_asset = spread_by(panel, ["asset_symbol"])
        recent = metrics.build_metrics(metrics.recent_rows(by_asset))
        report = written_analysis(panel, metrics.build_metrics(by_asset), keep, recent)
        write_parquet(report, f"{out}/written_analysis_lines")
    stored = spark.read.schema(report.schema).parquet(f"{out}/written_analysis_lines")
    write_text_lines(stored, f"{out}/written_analysis")
    return stored
