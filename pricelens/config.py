"""Default parameters shared by the operators.

Each value is only a keyword default; every operator takes it as an argument.
"""

from __future__ import annotations

# The asset every other asset is compared with.
BENCHMARK = "BTC"

# The pegged asset synthesised for every calendar day of a fetch.
PEGGED_ASSET = "USD"
PEGGED_PRICE = 1.0

# Trailing-return horizons in rows, and the report label of each, longest first.
RETURN_WINDOWS = (7, 30, 90, 180, 365)
HORIZON_LABELS = (("1Y", 365), ("6M", 180), ("3M", 90), ("1M", 30), ("7D", 7))

# Rolling volatility and correlation frames in rows.
RISK_WINDOWS = (30, 90, 365)

# Assets left out of the best/worst ranking and the correlation ranking.
RANKING_EXCLUDED = ("BTC", "USD")
CORRELATION_EXCLUDED = ("USD",)

# The fiat basket compared with the benchmark's volatility.
FIAT_BASKET = ("USD", "EUR", "GBP")

# Investment report amounts.
ONE_YEAR_AMOUNT = 1000.0
ONE_YEAR_DAYS = 365
DCA_MONTHLY_AMOUNT = 100.0
LUMP_SUM_AMOUNT = 1200.0

# Source labels written on normalized rows: chart rows of an unnamed provider, bars provider, pegged series.
CHART_SOURCE = "chart"
BARS_SOURCE = "massive"
PEGGED_SOURCE = "synthetic"

# Findings on landed closes: returns beyond this many standard deviations, runs of equal closes
# longer than this many rows, and sources whose closes differ by more than this share.
OUTLIER_DEVIATIONS = 5.0
STALE_ROWS = 5
CLOSE_TOLERANCE = 0.01

# Payload kinds: bars responses and chart responses.
BARS_KINDS = ("stock", "index", "fx")
CHART_KINDS = ("crypto",)

# Arrival order of normalized rows inside one batch: chart rows, the pegged
# series, then fx, stock and index bars.
ARRIVAL_GROUPS = (("chart", 0), ("pegged", 1), ("fx", 2), ("stock", 3), ("index", 4))

# Largest side, in rows, that a join may broadcast after its size was checked.
BROADCAST_MAX_ROWS = 2_000_000

# Tables of more rows than this are partitioned by their number of rows, with about so many for each task.
LARGE_TABLE_ROWS = 20_000_000
ROWS_PER_TASK = 500_000


def min_periods(window: int) -> int:
    """Minimum observations before a rolling statistic is defined."""
    return max(5, window // 6)

# Load times of the warehouse jobs: the first load and a later re-load.
LOAD_TIME = "2026-01-01T00:00:00+00:00"
RELOAD_TIME = "2026-01-02T00:00:00+00:00"

# Landing time that splits the raw layer into an earlier and a later batch.
LATE_BATCH_FROM = "2024-07-01T00:00:00+00:00"

# Landing time from which corrections reach a warehouse that already holds metrics.
LATE_PRICES_FROM = "2025-01-01T00:00:00+00:00"

# Landing times, from and to before, of the runs that are withdrawn as faulty.
FAULTY_RUNS = ("2022-01-01T00:00:00+00:00", "2022-12-01T00:00:00+00:00")

# Read-back, full-history and short re-run ranges of the warehouse jobs.
STAR_RANGE = ("2024-01-01", "2025-12-31")
HISTORY_RANGE = ("2020-01-01", "2025-12-31")
RERUN_RANGE = ("2025-10-01", "2025-12-31")
DAILY_RUN_RANGE = ("2025-01-02", "2025-12-31")

# A trailing daily run covers this many days up to and including its end.
TRAILING_DAYS = 364
TRAILING_END = "2025-12-31"

# Backfill history in ranges of this many days.
BACKFILL_DAYS = 364
