"""Reference SQL, for DuckDB over the landed tables registered as views under their names.

Each constant states in plain SQL what one job returns, so tests can compare
the Spark job with an independent engine.  The SQL favours clarity over
speed: row_number keep-last, correlated as-of subqueries, ordinary windows.
"""

from __future__ import annotations

# The cleaned panel: the last-landed row per (date, asset_symbol), kept only if positive.
_CLEAN = """
dedup AS (
  SELECT seq, date, asset_symbol,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source,
         row_number() OVER (PARTITION BY date, asset_symbol ORDER BY seq DESC) AS rn
  FROM raw_prices WHERE date IS NOT NULL
),
clean AS (SELECT date, asset_symbol, price, source FROM dedup WHERE rn = 1 AND price > 0)
"""


def _metrics_over(source: str, segment: str = "") -> str:
    """CTEs ``r``, ``b``, ``j`` and ``metrics`` over a (date, asset_symbol, price[, segment]) relation."""
    part = "asset_symbol" + (f", {segment}" if segment else "")
    seg_col = f", {segment}" if segment else ""
    bench_join = "r.date = b.date" + (f" AND r.{segment} = b.{segment}" if segment else "")
    return f"""
r AS (
  SELECT date, asset_symbol, price{seg_col},
         price / lag(price) OVER w - 1 AS daily_return,
         price / lag(price, 7) OVER w - 1 AS r7d,
         price / lag(price, 30) OVER w - 1 AS r30d,
         price / lag(price, 90) OVER w - 1 AS r90d,
         price / lag(price, 180) OVER w - 1 AS r180d,
         price / lag(price, 365) OVER w - 1 AS r365d
  FROM {source} WINDOW w AS (PARTITION BY {part} ORDER BY date)
),
b AS (
  SELECT date{seg_col}, daily_return AS btc_return, r7d AS b7, r30d AS b30, r90d AS b90, r180d AS b180, r365d AS b365
  FROM r WHERE asset_symbol = 'BTC'
),
j AS (
  SELECT r.*, b.btc_return, b.b7, b.b30, b.b90, b.b180, b.b365,
         CASE WHEN b.btc_return IS NOT NULL THEN r.daily_return END AS x,
         CASE WHEN r.daily_return IS NOT NULL THEN b.btc_return END AS y
  FROM r LEFT JOIN b ON {bench_join}
),
metrics AS (
  SELECT date, asset_symbol, price, daily_return, r7d, r30d, r90d, r180d, r365d,
    CASE WHEN count(daily_return) OVER f30 >= 5 THEN stddev_samp(daily_return) OVER f30 END AS vol_30d,
    CASE WHEN count(daily_return) OVER f90 >= 15 THEN stddev_samp(daily_return) OVER f90 END AS vol_90d,
    CASE WHEN count(daily_return) OVER f365 >= 60 THEN stddev_samp(daily_return) OVER f365 END AS vol_365d,
    btc_return,
    CASE WHEN count(x) OVER f30 >= 5 AND stddev_samp(x) OVER f30 * stddev_samp(y) OVER f30 <> 0
         THEN covar_samp(x, y) OVER f30 / (stddev_samp(x) OVER f30 * stddev_samp(y) OVER f30) END AS corr_btc_30d,
    CASE WHEN count(x) OVER f90 >= 15 AND stddev_samp(x) OVER f90 * stddev_samp(y) OVER f90 <> 0
         THEN covar_samp(x, y) OVER f90 / (stddev_samp(x) OVER f90 * stddev_samp(y) OVER f90) END AS corr_btc_90d,
    CASE WHEN count(x) OVER f365 >= 60 AND stddev_samp(x) OVER f365 * stddev_samp(y) OVER f365 <> 0
         THEN covar_samp(x, y) OVER f365 / (stddev_samp(x) OVER f365 * stddev_samp(y) OVER f365) END AS corr_btc_365d,
    r7d - b7 AS rel_r7d, r30d - b30 AS rel_r30d, r90d - b90 AS rel_r90d, r180d - b180 AS rel_r180d, r365d - b365 AS rel_r365d
  FROM j
  WINDOW f30 AS (PARTITION BY {part} ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         f90 AS (PARTITION BY {part} ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
         f365 AS (PARTITION BY {part} ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
)
"""


# Returns, trailing returns, volatility, benchmark alignment, correlation and relative returns.
_METRICS = _CLEAN + "," + _metrics_over("clean")

_SNAPSHOT = _METRICS + """,
snapshot AS (SELECT * FROM metrics WHERE date = (SELECT max(date) FROM metrics))
"""

_LATEST_VALID = _METRICS + """,
horizons AS (
  SELECT * FROM (VALUES ('1Y', 1), ('6M', 2), ('3M', 3), ('1M', 4), ('7D', 5)) AS h("window", ord)
),
long AS (
  SELECT date, asset_symbol, '1Y' AS "window", r365d AS ret, rel_r365d AS rel_ret FROM metrics
  UNION ALL SELECT date, asset_symbol, '6M', r180d, rel_r180d FROM metrics
  UNION ALL SELECT date, asset_symbol, '3M', r90d, rel_r90d FROM metrics
  UNION ALL SELECT date, asset_symbol, '1M', r30d, rel_r30d FROM metrics
  UNION ALL SELECT date, asset_symbol, '7D', r7d, rel_r7d FROM metrics
),
latest_valid AS (
  SELECT "window", asset_symbol, date, ret, rel_ret FROM (
    SELECT *, row_number() OVER (PARTITION BY "window", asset_symbol ORDER BY date DESC) AS rn
    FROM long WHERE ret IS NOT NULL AND rel_ret IS NOT NULL
  ) WHERE rn = 1
)
"""

_BEST_WORST = _LATEST_VALID + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "window" ORDER BY rel_ret DESC, asset_symbol) AS best_rn,
            row_number() OVER (PARTITION BY "window" ORDER BY rel_ret ASC, asset_symbol) AS worst_rn
  FROM latest_valid WHERE asset_symbol NOT IN ('BTC', 'USD')
),
best_worst AS (
  SELECT b."window", b.asset_symbol AS best_asset, b.rel_ret AS best_rel_vs_btc,
         w.asset_symbol AS worst_asset, w.rel_ret AS worst_rel_vs_btc, h.ord
  FROM ranked b JOIN ranked w ON b."window" = w."window" AND b.best_rn = 1 AND w.worst_rn = 1
  JOIN horizons h ON h."window" = b."window"
)
"""

CLEAN_PRICES = "WITH " + _CLEAN + "SELECT date, asset_symbol, price, source FROM clean"

DEDUP_KEEP_LAST = "WITH " + _CLEAN + "SELECT seq, date, asset_symbol, price, source FROM dedup WHERE rn = 1"

NULL_COUNTS = """
SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS nulls FROM raw_prices
UNION ALL SELECT 'asset_symbol', count(*) FILTER (WHERE asset_symbol IS NULL) FROM raw_prices
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM raw_prices
"""

NON_POSITIVE_PRICES = """
SELECT seq, date, asset_symbol, price, source, CAST(landed_at AS TIMESTAMP) AS landed_at
FROM raw_prices WHERE price <= 0 AND NOT isnan(price)
"""

DUPLICATE_ROWS = """
SELECT seq, date, asset_symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source,
       CAST(landed_at AS TIMESTAMP) AS landed_at
FROM (SELECT *, count(*) OVER (PARTITION BY date, asset_symbol) AS n FROM raw_prices) WHERE n > 1
"""

MISSING_DAYS = """
SELECT asset_symbol, CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM raw_prices WHERE date IS NOT NULL GROUP BY asset_symbol
"""

QUALITY_REPORT = """
WITH k AS (SELECT date, asset_symbol, count(*) AS n FROM raw_prices GROUP BY date, asset_symbol)
SELECT 'null_date' AS metric, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS value FROM raw_prices
UNION ALL SELECT 'null_asset_symbol', count(*) FILTER (WHERE asset_symbol IS NULL) FROM raw_prices
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM raw_prices
UNION ALL SELECT 'duplicate_rows', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM k
UNION ALL SELECT 'non_positive_prices', count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) FROM raw_prices
"""

REJECTED_PRICE_ROWS = """
WITH r AS (
  SELECT DISTINCT seq, date, asset_symbol, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source FROM raw_prices
), m AS (SELECT *, max(seq) OVER (PARTITION BY date, asset_symbol) AS mx FROM r)
SELECT seq, date, asset_symbol, price, source,
  CASE WHEN date IS NULL THEN 'null_date' WHEN seq < mx THEN 'superseded'
       WHEN price IS NULL THEN 'null_price' WHEN price <= 0 THEN 'non_positive' END AS reason
FROM m
WHERE date IS NULL OR seq < mx OR price IS NULL OR price <= 0
"""

PRICE_REVISIONS = """
WITH r AS (
  SELECT DISTINCT seq, date, asset_symbol, price FROM raw_prices
  WHERE date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
)
SELECT date, asset_symbol, count(*) AS landings, count(DISTINCT price) AS distinct_prices,
       arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price
FROM r GROUP BY date, asset_symbol HAVING count(DISTINCT price) >= 2
"""

UNMAPPED_SYMBOLS = "WITH " + _CLEAN + """
SELECT asset_symbol, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM clean WHERE asset_symbol NOT IN (SELECT asset_symbol FROM asset_catalog)
GROUP BY asset_symbol
"""

CALENDAR_ATTRIBUTES = "WITH " + _CLEAN + """
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(quarter(date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT date FROM clean)
"""

DAILY_RETURNS = "WITH " + _METRICS + "SELECT date, asset_symbol, price, daily_return FROM metrics"

ROLLING_RETURNS = "WITH " + _METRICS + "SELECT date, asset_symbol, r7d, r30d, r90d, r180d, r365d FROM metrics"

ROLLING_VOLATILITY = "WITH " + _METRICS + "SELECT date, asset_symbol, vol_30d, vol_90d, vol_365d FROM metrics"

BENCHMARK_ALIGN = "WITH " + _METRICS + "SELECT date, asset_symbol, daily_return, btc_return FROM metrics"

ROLLING_CORRELATION = (
    "WITH " + _METRICS + "SELECT date, asset_symbol, btc_return, corr_btc_30d, corr_btc_90d, corr_btc_365d FROM metrics"
)

RELATIVE_PERFORMANCE = (
    "WITH "
    + _METRICS
    + "SELECT date, asset_symbol, r7d, r30d, r90d, r180d, r365d, rel_r7d, rel_r30d, rel_r90d, rel_r180d, rel_r365d FROM metrics"
)

BUILD_METRICS = "WITH " + _METRICS + "SELECT * FROM metrics"

LATEST_SNAPSHOT = "WITH " + _SNAPSHOT + "SELECT * FROM snapshot"

LATEST_VALID_PER_ASSET = "WITH " + _LATEST_VALID + "SELECT * FROM latest_valid"

BEST_WORST_VS_BENCHMARK = (
    "WITH " + _BEST_WORST + "SELECT \"window\", best_asset, best_rel_vs_btc, worst_asset, worst_rel_vs_btc FROM best_worst"
)

VOLATILITY_RANKING = "WITH " + _SNAPSHOT + """
SELECT CAST(row_number() OVER (ORDER BY vol_30d DESC NULLS LAST, asset_symbol) AS INTEGER) AS rank,
       asset_symbol, vol_30d, vol_90d, vol_365d
FROM snapshot
"""

_CORR_RANKING = _SNAPSHOT + """,
corr_ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY corr_btc_30d DESC NULLS LAST, asset_symbol) AS INTEGER) AS rank,
         asset_symbol, corr_btc_30d, corr_btc_90d, corr_btc_365d
  FROM snapshot WHERE asset_symbol <> 'USD'
)
"""

CORRELATION_RANKING = "WITH " + _CORR_RANKING + "SELECT * FROM corr_ranking"

_VERDICT = _SNAPSHOT + """,
verdict AS (
  SELECT max(vol_30d) FILTER (WHERE asset_symbol = 'BTC') AS btc_vol_30d,
         avg(vol_30d) FILTER (WHERE asset_symbol IN ('USD', 'EUR', 'GBP')) AS fiat_vol_30d
  FROM snapshot
)
"""

VOLATILITY_VERDICT = "WITH " + _VERDICT + """
SELECT btc_vol_30d, fiat_vol_30d,
       CASE WHEN btc_vol_30d > fiat_vol_30d THEN 'Bitcoin' ELSE 'Fiat currencies (avg)' END AS more_volatile
FROM verdict
"""

_ASOF = _CLEAN + """,
priced AS (
  SELECT s.scenario_id, s.asset_symbol, s.amount,
         (SELECT min(c.date) FROM clean c WHERE c.asset_symbol = s.asset_symbol AND c.date >= s.start_date) AS buy_date,
         (SELECT max(c.date) FROM clean c WHERE c.asset_symbol = s.asset_symbol AND c.date <= s.end_date) AS sell_date
  FROM scenarios s
),
asof_rows AS (
  SELECT p.*, b.price AS buy_price, e.price AS sell_price
  FROM priced p
  LEFT JOIN clean b ON b.asset_symbol = p.asset_symbol AND b.date = p.buy_date
  LEFT JOIN clean e ON e.asset_symbol = p.asset_symbol AND e.date = p.sell_date
)
"""

ASOF_PRICES = "WITH " + _ASOF + "SELECT scenario_id, asset_symbol, buy_date, buy_price, sell_date, sell_price FROM asof_rows"

INVESTMENT_VALUE = "WITH " + _ASOF + """
SELECT scenario_id, asset_symbol, amount, buy_date, sell_date, amount * sell_price / buy_price AS value FROM asof_rows
"""

_ONE_YEAR = _CLEAN + """,
bounds AS (SELECT max(date) AS l FROM clean),
req AS (SELECT DISTINCT asset_symbol, CAST(l - INTERVAL 365 DAY AS DATE) AS start_date, l AS end_date FROM clean, bounds),
picked AS (
  SELECT r.*,
         (SELECT min(c.date) FROM clean c WHERE c.asset_symbol = r.asset_symbol AND c.date >= r.start_date) AS buy_date,
         (SELECT max(c.date) FROM clean c WHERE c.asset_symbol = r.asset_symbol AND c.date <= r.end_date) AS last_date
  FROM req r
),
one_year AS (
  SELECT p.asset_symbol, p.start_date, p.end_date, p.buy_date,
         CASE WHEN p.buy_date IS NOT NULL THEN p.last_date END AS sell_date,
         CASE WHEN p.buy_date IS NOT NULL THEN 1000.0 * e.price / b.price END AS value
  FROM picked p
  LEFT JOIN clean b ON b.asset_symbol = p.asset_symbol AND b.date = p.buy_date
  LEFT JOIN clean e ON e.asset_symbol = p.asset_symbol AND e.date = p.last_date
)
"""

ONE_YEAR_VALUE = "WITH " + _ONE_YEAR + "SELECT * FROM one_year"

_MONTHLY = _CLEAN + """,
monthly AS (
  SELECT asset_symbol, date_trunc('month', date) AS month,
         arg_min(price, date) AS first_price, arg_max(price, date) AS last_price, min(date) AS date
  FROM clean GROUP BY asset_symbol, date_trunc('month', date)
)
"""

FIRST_OF_MONTH = "WITH " + _MONTHLY + "SELECT asset_symbol, CAST(month AS DATE) AS month, date, first_price AS price FROM monthly"

DCA_PER_ASSET = "WITH " + _MONTHLY + """
SELECT asset_symbol, count(*) AS months, sum(100.0 / first_price) AS units,
       sum(100.0 / first_price) * arg_max(last_price, month) AS final_value
FROM monthly GROUP BY asset_symbol
"""

_DCA_BTC = _MONTHLY + """,
dca_btc AS (
  SELECT 'BTC' AS asset_symbol, count(*) AS months, sum(100.0 / first_price) AS units,
         sum(100.0 / first_price) * arg_max(last_price, month) AS dca_value,
         1200.0 * arg_max(last_price, month) / arg_min(first_price, month) AS lump_sum_value
  FROM monthly WHERE asset_symbol = 'BTC'
)
"""

DCA = "WITH " + _DCA_BTC + "SELECT asset_symbol, months, units, dca_value AS final_value FROM dca_btc"

DCA_VS_LUMP_SUM = "WITH " + _DCA_BTC + "SELECT * FROM dca_btc"

DAILY_CLOSE = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, asset_symbol,
       arg_max(price, (ts, tick_id)) AS price, (SELECT min(source) FROM raw_prices WHERE asset_symbol = 'BTC') AS source
FROM price_ticks WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY CAST(ts AT TIME ZONE 'UTC' AS DATE), asset_symbol
"""

CONSTANT_SERIES = """
SELECT CAST(d AS DATE) AS date, 'USD' AS asset_symbol, 1.0 AS price, 'synthetic' AS source
FROM (SELECT min(range_start) AS lo, max(range_end) AS hi FROM payloads),
     LATERAL (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
WHERE lo <= hi
"""

# Bars elements as JSON values, with their 0-based position.
_BARS = """
bars_payloads AS (
  SELECT payload_id, symbol, kind, body FROM payloads WHERE kind IN ('stock', 'index', 'fx')
),
bar_el AS (
  SELECT payload_id, symbol, kind, CAST(i - 1 AS INTEGER) AS pos, CAST(body AS JSON) -> ('$.results[' || (i - 1) || ']') AS bar
  FROM bars_payloads,
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(CAST(body AS JSON), '$.results') AS BIGINT) + 1)) AS i)
  WHERE json_valid(body) AND json_type(CAST(body AS JSON), '$.results') = 'ARRAY'
),
bar_val AS (
  SELECT payload_id, symbol, kind, pos,
         json_type(bar, '$.t') AS t_type, bar ->> '$.t' AS t_text,
         json_type(bar, '$.c') AS c_type, bar ->> '$.c' AS c_text
  FROM bar_el
)
"""

_VALIDATE = _BARS + """,
chart_payloads AS (SELECT payload_id, symbol, kind, body FROM payloads WHERE kind = 'crypto'),
checks AS (
  SELECT p.payload_id, p.symbol, p.kind,
    CASE
      WHEN NOT json_valid(p.body) OR json_type(CAST(p.body AS JSON)) <> 'OBJECT' THEN 'invalid_json'
      WHEN p.kind <> 'crypto' AND coalesce(json_type(CAST(p.body AS JSON), '$.results'), '') <> 'ARRAY' THEN 'missing_array'
      WHEN p.kind = 'crypto' AND coalesce(json_type(CAST(p.body AS JSON), '$.prices'), '') <> 'ARRAY' THEN 'missing_array'
      WHEN p.kind <> 'crypto' AND json_array_length(CAST(p.body AS JSON), '$.results') = 0 THEN 'empty_array'
      WHEN p.kind = 'crypto' AND json_array_length(CAST(p.body AS JSON), '$.prices') = 0 THEN 'empty_array'
      WHEN p.kind <> 'crypto' AND NOT EXISTS (
        SELECT 1 FROM bar_val v WHERE v.payload_id = p.payload_id AND v.t_type IS NOT NULL) THEN 'no_t'
      WHEN p.kind <> 'crypto' AND NOT EXISTS (
        SELECT 1 FROM bar_val v WHERE v.payload_id = p.payload_id AND v.c_type IS NOT NULL) THEN 'no_c'
    END AS reason
  FROM payloads p WHERE p.kind IN ('stock', 'index', 'fx', 'crypto')
)
"""

PAYLOAD_VALIDATE = "WITH " + _VALIDATE + "SELECT payload_id, symbol, kind, reason FROM checks WHERE reason IS NOT NULL"

_NUMERIC = """(CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR') AND isfinite(TRY_CAST({v} AS DOUBLE))
              THEN TRY_CAST({v} AS DOUBLE) END)"""

_BARS_ROWS = _VALIDATE + """,
bars_rows AS (
  SELECT v.payload_id, v.pos,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(v.t_text AS DOUBLE) / 86400000) AS INTEGER) AS DATE) AS date,
         v.symbol AS asset_symbol, """ + _NUMERIC.format(t="v.c_type", v="v.c_text") + """ AS price,
         'massive' AS source, v.kind
  FROM bar_val v JOIN checks k ON k.payload_id = v.payload_id AND k.reason IS NULL
)
"""

BARS_NORMALIZE = (
    "WITH " + _BARS_ROWS + "SELECT payload_id, pos, date, asset_symbol, price, source FROM bars_rows WHERE price IS NOT NULL"
)

BARS_CLOSE_PRICE = "WITH " + _BARS + """
SELECT payload_id, pos, make_timestamp(CAST(TRY_CAST(t_text AS DOUBLE) AS BIGINT) * 1000) AS date, symbol AS asset,
       """ + _NUMERIC.format(t="c_type", v="c_text") + """ AS close_price
FROM bar_val
"""

RELABEL_FX = "WITH " + _BARS_ROWS + """,
pairs AS (SELECT pair, min(asset_symbol) AS currency FROM asset_catalog WHERE pair IS NOT NULL GROUP BY pair)
SELECT b.payload_id, b.pos, b.date, coalesce(p.currency, b.asset_symbol) AS asset_symbol, b.price, b.source
FROM bars_rows b LEFT JOIN pairs p ON p.pair = b.asset_symbol
WHERE b.kind = 'fx' AND b.price IS NOT NULL
"""

_CHART_POINTS = _VALIDATE + """,
chart_el AS (
  SELECT c.payload_id, c.symbol, CAST(i - 1 AS INTEGER) AS pos,
         CAST(c.body AS JSON) -> ('$.prices[' || (i - 1) || ']') AS pt
  FROM chart_payloads c JOIN checks k ON k.payload_id = c.payload_id AND k.reason IS NULL,
       LATERAL (SELECT unnest(range(1, CAST(json_array_length(CAST(c.body AS JSON), '$.prices') AS BIGINT) + 1)) AS i)
),
chart_val AS (
  SELECT payload_id, symbol, pos, TRY_CAST(pt ->> '$[0]' AS DOUBLE) AS ms,
         json_type(pt, '$[1]') AS p_type, pt ->> '$[1]' AS p_text
  FROM chart_el
),
chart_points AS (
  SELECT payload_id, symbol, pos, ms,
         CAST(DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS DATE) AS date,
         """ + _NUMERIC.format(t="p_type", v="p_text") + """ AS price, p_type, p_text
  FROM chart_val
)
"""

CHART_NORMALIZE = "WITH " + _CHART_POINTS + """
SELECT payload_id, date, symbol AS asset_symbol, price, (SELECT min(source) FROM raw_prices WHERE asset_symbol = 'BTC') AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY payload_id, date ORDER BY ms DESC, pos DESC) AS rn
  FROM chart_points WHERE price IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""

DROPPED_BARS = "WITH " + _BARS_ROWS + "," + _CHART_POINTS.split(_VALIDATE + ",", 1)[1] + """
SELECT payload_id, pos, CASE WHEN c_type IS NULL OR c_type = 'NULL' THEN 'no_price' ELSE 'not_numeric' END AS reason
FROM bar_val v WHERE v.payload_id IN (SELECT payload_id FROM checks WHERE reason IS NULL)
  AND """ + _NUMERIC.format(t="c_type", v="c_text") + """ IS NULL
UNION ALL
SELECT payload_id, pos, CASE WHEN p_type IS NULL OR p_type = 'NULL' THEN 'no_price' ELSE 'not_numeric' END
FROM chart_points WHERE price IS NULL
"""

_DIM_ASSET = """
dim_asset AS (
  SELECT CAST(row_number() OVER (ORDER BY asset_symbol) AS INTEGER) AS asset_key,
         asset_symbol, asset_name, asset_type, currency
  FROM asset_catalog
)
"""

_MEASURES = """daily_return, vol_30d, vol_90d, vol_365d, corr_btc_30d, corr_btc_90d, corr_btc_365d,
  r7d, r30d, r90d, r180d, r365d, rel_r7d, rel_r30d, rel_r90d, rel_r180d, rel_r365d"""

_DATE_KEY = "CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER)"

WAREHOUSE_INIT = "WITH " + _DIM_ASSET + "SELECT * FROM dim_asset"

DIM_ASSET_UPSERT = """
WITH first_load AS (
  SELECT row_number() OVER (ORDER BY asset_symbol) AS k, * FROM asset_catalog WHERE asset_type IN ('crypto', 'fx')
), second_load AS (
  SELECT (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY asset_symbol) AS k, *
  FROM asset_catalog WHERE asset_symbol NOT IN (SELECT asset_symbol FROM first_load)
)
SELECT CAST(k AS INTEGER) AS asset_key, asset_symbol, asset_name, asset_type, currency FROM first_load
UNION ALL
SELECT CAST(k AS INTEGER), asset_symbol, asset_name, asset_type, currency FROM second_load
"""

_FACTS = _CLEAN + "," + _DIM_ASSET + """,
facts AS (
  SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, c.price, c.source, c.date, c.asset_symbol
  FROM clean c JOIN dim_asset d ON d.asset_symbol = c.asset_symbol
)
"""

LOAD_WAREHOUSE = "WITH " + _FACTS + """
SELECT date_key, asset_key, price, source, TIMESTAMP '2026-01-01 00:00:00' AS ingested_at FROM facts
"""

RERUN_RANGE = "WITH " + _FACTS + """
SELECT date_key, asset_key, price, source, TIMESTAMP '2026-01-02 00:00:00' AS ingested_at FROM facts
"""

STAR_PRICES = "WITH " + _FACTS + """
SELECT date, asset_symbol, price FROM facts WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

UPSERT_PRICES = "WITH " + _DIM_ASSET + """,
batches AS (
  SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 ELSE 2 END AS batch FROM raw_prices
),
last_rows AS (
  SELECT date, asset_symbol, batch, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, source,
         row_number() OVER (PARTITION BY batch, date, asset_symbol ORDER BY seq DESC) AS rn
  FROM batches WHERE date IS NOT NULL
),
clean_batches AS (SELECT * FROM last_rows WHERE rn = 1 AND price > 0),
keyed AS (
  SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, c.price, c.source, c.batch
  FROM clean_batches c JOIN dim_asset d ON d.asset_symbol = c.asset_symbol
)
SELECT date_key, asset_key, price, source,
       CASE WHEN batch = 2 THEN TIMESTAMP '2026-01-02 00:00:00' ELSE TIMESTAMP '2026-01-01 00:00:00' END AS ingested_at
FROM keyed k
WHERE batch = 2 OR NOT EXISTS (
  SELECT 1 FROM keyed l WHERE l.batch = 2 AND l.date_key = k.date_key AND l.asset_key = k.asset_key)
"""

_HISTORY = _FACTS + """,
history AS (SELECT date, asset_symbol, price FROM facts WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'),
""" + _metrics_over("history")

STORE_METRICS = "WITH " + _HISTORY + """
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, """ + _MEASURES + """
FROM metrics m JOIN dim_asset d USING (asset_symbol)
"""

_SHORT = _FACTS + """,
short_panel AS (SELECT date, asset_symbol, price FROM facts WHERE date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'),
""" + _metrics_over("short_panel")

UPSERT_METRICS = (
    "WITH full_run AS (" + STORE_METRICS + "), short_run AS (WITH " + _SHORT + """
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, """ + _MEASURES + """
FROM metrics m JOIN dim_asset d USING (asset_symbol))
SELECT * FROM short_run
UNION ALL
SELECT * FROM full_run WHERE date_key NOT IN (SELECT date_key FROM short_run)
"""
)

_BACKFILL = _FACTS + """,
ranged AS (
  SELECT date, asset_symbol, price, CAST(floor((date - DATE '2020-01-01') / 364) AS INTEGER) AS range_id
  FROM facts WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
),
""" + _metrics_over("ranged", "range_id")

BACKFILL_RANGES = "WITH " + _BACKFILL + """
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, """ + _MEASURES + """
FROM metrics m JOIN dim_asset d USING (asset_symbol)
"""


def _money(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'nan' ELSE format('{{:,.2f}}', {x}) END"


def _fixed(x: str, d: int) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'nan' ELSE printf('%.{d}f', {x}) END"


def _short(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'nan' ELSE CAST({x} AS VARCHAR) END"


_OUTPERFORMANCE = _BEST_WORST + """,
outperformance AS (
  SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS line_no,
         '- **' || "window" || '**: Best vs BTC = **' || best_asset || '** (relative: ' || """ + _fixed("best_rel_vs_btc", 4) + """
         || '); Worst vs BTC = **' || worst_asset || '** (relative: ' || """ + _fixed("worst_rel_vs_btc", 4) + """ || ')' AS text
  FROM best_worst
  UNION ALL
  SELECT 1, 'Not enough data to compute windows.' WHERE NOT EXISTS (SELECT 1 FROM best_worst)
)
"""

OUTPERFORMANCE_LINES = "WITH " + _OUTPERFORMANCE + "SELECT * FROM outperformance"

_INVESTMENT = _ONE_YEAR + """,
investment AS (
  SELECT 1 AS line_no,
         '- $1,000 invested in BTC about one year ago is worth **$' || """ + _money("(SELECT max(value) FROM one_year WHERE asset_symbol = 'BTC')") + """
         || '** (based on first available price >= ' || strftime(CAST(l - INTERVAL 365 DAY AS DATE), '%Y-%m-%d')
         || ' 00:00:00 and last price at ' || strftime(l, '%Y-%m-%d') || ' 00:00:00).' AS text
  FROM bounds
)
"""

INVESTMENT_LINES = "WITH " + _INVESTMENT + "SELECT * FROM investment"

_DCA_LINES = _DCA_BTC + """,
dca_text AS (
  SELECT 1 AS line_no, '- DCA ($100/month): bought over **' || CAST(months AS VARCHAR) || '** months, accumulated **'
         || """ + _fixed("units", 6) + """ || ' BTC**, final value **$' || """ + _money("dca_value") + """ || '**' AS text FROM dca_btc
  UNION ALL
  SELECT 2, '- Lump sum ($1200 at start): final value **$' || """ + _money("lump_sum_value") + """ || '**' FROM dca_btc
)
"""

DCA_LINES = "WITH " + _DCA_LINES + "SELECT * FROM dca_text"

_VOL_LINES = _VERDICT + """,
vol_text AS (
  SELECT 1 AS line_no, '- 30D volatility BTC: **' || """ + _fixed("btc_vol_30d", 6) + """ || '**, average fiat (USD/EUR/GBP): **'
         || """ + _fixed("fiat_vol_30d", 6) + """ || '**' AS text FROM verdict
  UNION ALL
  SELECT 2, '- More volatile (30D): **'
         || CASE WHEN btc_vol_30d > fiat_vol_30d THEN 'Bitcoin' ELSE 'Fiat currencies (avg)' END || '**' FROM verdict
)
"""

VOLATILITY_LINES = "WITH " + _VOL_LINES + "SELECT * FROM vol_text"

_APPENDIX = _CORR_RANKING + """,
appendix AS (
  SELECT rank AS line_no, '- ' || asset_symbol || ': corr_30d=' || """ + _short("corr_btc_30d") + """
         || ', corr_90d=' || """ + _short("corr_btc_90d") + """ || ', corr_365d=' || """ + _short("corr_btc_365d") + """ AS text
  FROM corr_ranking
)
"""

CORRELATION_APPENDIX = "WITH " + _APPENDIX + "SELECT * FROM appendix"

# Chart rows, relabelled bars rows and the pegged series of a payload batch, in arrival order.
_INGEST = _BARS_ROWS + "," + _CHART_POINTS.split(_VALIDATE + ",", 1)[1] + """,
pairs AS (SELECT pair, min(asset_symbol) AS currency FROM asset_catalog WHERE pair IS NOT NULL GROUP BY pair),
chart_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY payload_id, date ORDER BY ms DESC, pos DESC) AS rn
    FROM chart_points WHERE price IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
),
pegged AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(range_start) AS lo, max(range_end) AS hi FROM payloads),
       LATERAL (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
  WHERE lo <= hi
),
landed AS (
  SELECT date, symbol AS asset_symbol, price, (SELECT min(source) FROM raw_prices WHERE asset_symbol = 'BTC') AS source, payload_id, pos, 0 AS grp FROM chart_kept
  UNION ALL
  SELECT date, 'USD', 1.0, 'synthetic', NULL, NULL, 1 FROM pegged
  UNION ALL
  SELECT b.date, CASE WHEN b.kind = 'fx' THEN coalesce(p.currency, b.asset_symbol) ELSE b.asset_symbol END,
         b.price, b.source, b.payload_id, b.pos, CASE b.kind WHEN 'fx' THEN 2 WHEN 'stock' THEN 3 ELSE 4 END
  FROM bars_rows b LEFT JOIN pairs p ON b.kind = 'fx' AND p.pair = b.asset_symbol
  WHERE b.price IS NOT NULL
),
arrived AS (
  SELECT date, asset_symbol, price, source, payload_id, pos,
         row_number() OVER (ORDER BY grp, payload_id NULLS FIRST, pos NULLS FIRST, date NULLS FIRST) AS arrival
  FROM landed
)
"""

INGEST_PAYLOADS = "WITH " + _INGEST + "SELECT * FROM arrived"

STREAMING_PAYLOAD_INGEST = "WITH " + _INGEST + """
SELECT date, asset_symbol, price, source, payload_id, pos FROM landed WHERE grp <> 1
"""

_DAILY = _INGEST + ", " + _DIM_ASSET + """,
last_arrived AS (
  SELECT *, row_number() OVER (PARTITION BY date, asset_symbol ORDER BY arrival DESC) AS rn FROM arrived WHERE date IS NOT NULL
),
run_panel AS (
  SELECT l.date, l.asset_symbol, l.price FROM last_arrived l JOIN dim_asset d ON d.asset_symbol = l.asset_symbol
  WHERE l.rn = 1 AND l.price > 0 AND l.date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31'
),
""" + _metrics_over("run_panel")

DAILY_PRICE_RUN = "WITH " + _DAILY + "SELECT * FROM metrics"

RETURN_OUTLIERS = "WITH " + _METRICS + """,
limited AS (SELECT *, lag(vol_30d) OVER (PARTITION BY asset_symbol ORDER BY date) AS trailing_vol FROM metrics)
SELECT l.date, l.asset_symbol, d.seq, l.price, l.daily_return, l.trailing_vol
FROM limited l JOIN (SELECT DISTINCT seq, date, asset_symbol FROM dedup WHERE rn = 1) d USING (date, asset_symbol)
WHERE abs(l.daily_return) > 5 * l.trailing_vol
"""

# The backup feed, cleaned like the raw layer.
_FEED = _CLEAN.replace("raw_prices", "feed_closes").replace("dedup", "feed_dedup").replace("clean AS", "feed AS")

STALE_PRICES = "WITH " + _FEED + """,
steps AS (
  SELECT *, row_number() OVER (PARTITION BY asset_symbol ORDER BY date)
          - row_number() OVER (PARTITION BY asset_symbol, price ORDER BY date) AS run
  FROM feed
)
SELECT asset_symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows, price
FROM steps GROUP BY asset_symbol, price, run HAVING count(*) > 5
"""

CLOSE_RECONCILIATION = "WITH " + _INGEST + "," + _CLEAN + "," + _FEED + """,
arrived_last AS (
  SELECT date, asset_symbol, price FROM arrived WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, asset_symbol ORDER BY arrival DESC) = 1
),
tick_days AS (""" + DAILY_CLOSE + """),
closes AS (
  SELECT date, asset_symbol, c.price AS raw_close, a.price AS payload_close, t.price AS tick_close, f.price AS feed_close
  FROM clean c
  FULL JOIN (SELECT * FROM arrived_last WHERE price > 0) a USING (date, asset_symbol)
  FULL JOIN (SELECT * FROM tick_days WHERE price > 0) t USING (date, asset_symbol)
  FULL JOIN feed f USING (date, asset_symbol)
),
spreads AS (
  SELECT *, greatest(raw_close, payload_close, tick_close, feed_close)
          / least(raw_close, payload_close, tick_close, feed_close) - 1 AS spread FROM closes
)
SELECT * FROM spreads WHERE spread > 0.01
"""

LANDING_AUDIT = """
WITH rows AS (
  SELECT seq, any_value(date) AS date, any_value(asset_symbol) AS asset_symbol, any_value(price) AS price,
         any_value(landed_at) AS landed_at, count(*) - 1 AS copies
  FROM raw_prices GROUP BY seq
),
fates AS (
  SELECT landed_at, copies, CASE
    WHEN date IS NULL THEN 'null_date'
    WHEN seq < max(seq) OVER (PARTITION BY date, asset_symbol) THEN 'superseded'
    WHEN price IS NULL OR isnan(price) THEN 'null_price'
    WHEN price <= 0 THEN 'non_positive'
    WHEN asset_symbol NOT IN (SELECT asset_symbol FROM asset_catalog) THEN 'unmapped'
    ELSE 'stored' END AS fate
  FROM rows
)
SELECT landed_at, count(*) AS landed, CAST(sum(copies) AS BIGINT) AS replays,
       count(*) FILTER (fate = 'null_date') AS null_date, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'null_price') AS null_price, count(*) FILTER (fate = 'non_positive') AS non_positive,
       count(*) FILTER (fate = 'unmapped') AS unmapped, count(*) FILTER (fate = 'stored') AS stored
FROM fates GROUP BY landed_at
"""

INVESTMENT_BOOK = "WITH " + _ASOF + """,
open_days AS (
  SELECT asset_symbol, amount, buy_price, CAST(unnest(generate_series(buy_date, sell_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM asof_rows WHERE amount IS NOT NULL AND NOT isnan(amount) AND buy_date <= sell_date
)
SELECT o.date, count(*) AS positions, sum(o.amount) AS invested, sum(o.amount * c.price / o.buy_price) AS value
FROM open_days o ASOF JOIN clean c ON o.asset_symbol = c.asset_symbol AND o.date >= c.date
GROUP BY o.date
"""

CLASS_PERFORMANCE = "WITH " + _FACTS + """,
changes AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, f.asset_symbol, d.asset_type,
         arg_max(price, date) / arg_min(price, date) - 1 AS change
  FROM facts f JOIN dim_asset d USING (asset_key) GROUP BY ALL
)
SELECT c.year, c.quarter, c.asset_type, count(*) AS assets, avg(c.change) AS mean_return, median(c.change) AS median_return,
       any_value(b.change) AS btc_return, CAST(sum(CAST(c.change > b.change AS INTEGER)) AS BIGINT) AS beat_btc
FROM changes c LEFT JOIN changes b ON b.asset_symbol = 'BTC' AND b.year = c.year AND b.quarter = c.quarter
WHERE c.asset_symbol NOT IN ('BTC', 'USD')
GROUP BY c.year, c.quarter, c.asset_type
"""

def _final_metrics(closes: str) -> str:
    """Stored metrics of the catalog's assets over the CTE ``closes`` (date, asset_symbol, price)."""
    return closes + """,
known AS (SELECT c.date, c.asset_symbol, c.price FROM closes c JOIN dim_asset USING (asset_symbol)),""" + _metrics_over("known") + """
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, """ + _MEASURES + """
FROM metrics m JOIN dim_asset d USING (asset_symbol)
"""


LATE_PRICE_REFRESH = "WITH " + _DIM_ASSET + _final_metrics(""",
last_rows AS (
  SELECT date, asset_symbol, price, landed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS late,
         row_number() OVER (PARTITION BY late, date, asset_symbol ORDER BY seq DESC) AS rn
  FROM raw_prices WHERE date IS NOT NULL
),
valid AS (SELECT * FROM last_rows WHERE rn = 1 AND price > 0 AND NOT isnan(price)),
closes AS (SELECT date, asset_symbol, arg_max(price, late) AS price FROM valid GROUP BY ALL)""")

RETRACT_RUNS = "WITH " + _DIM_ASSET + _final_metrics(""",
last_rows AS (
  SELECT date, asset_symbol, price, row_number() OVER (PARTITION BY date, asset_symbol ORDER BY seq DESC) AS rn
  FROM raw_prices
  WHERE date IS NOT NULL
    AND NOT (landed_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2022-12-01 00:00:00+00')
),
closes AS (SELECT date, asset_symbol, price FROM last_rows WHERE rn = 1 AND price > 0 AND NOT isnan(price))""")

TRAILING_DAILY_RUN = "WITH full_run AS (" + STORE_METRICS + "), short_run AS (WITH " + _INGEST + "," + _FACTS + """,
arrived_last AS (
  SELECT date, asset_symbol, price FROM arrived WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, asset_symbol ORDER BY arrival DESC) = 1
),
batch AS (SELECT a.* FROM arrived_last a JOIN dim_asset USING (asset_symbol) WHERE price > 0),
stored AS (
  SELECT * FROM batch
  UNION ALL
  SELECT date, asset_symbol, price FROM facts f WHERE NOT EXISTS (FROM batch b WHERE b.date = f.date AND b.asset_symbol = f.asset_symbol)
),
run_panel AS (SELECT * FROM stored WHERE date BETWEEN DATE '2025-01-02' AND DATE '2025-12-31'),
""" + _metrics_over("run_panel") + """
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, """ + _MEASURES + """
FROM metrics m JOIN dim_asset d USING (asset_symbol))
SELECT * FROM short_run
UNION ALL
SELECT * FROM full_run f WHERE NOT EXISTS (FROM short_run s WHERE s.date_key = f.date_key AND s.asset_key = f.asset_key)
"""

STREAMING_WAREHOUSE_LOAD = "WITH " + _DIM_ASSET + """,
valid AS (
  SELECT *, row_number() OVER (PARTITION BY date, asset_symbol ORDER BY seq DESC) AS rn
  FROM raw_prices WHERE date IS NOT NULL AND price > 0 AND NOT isnan(price)
)
SELECT """ + _DATE_KEY + """ AS date_key, d.asset_key, v.price, v.source
FROM valid v JOIN dim_asset d ON d.asset_symbol = v.asset_symbol WHERE v.rn = 1
"""

QUERIES = {
    "outperformance_lines": OUTPERFORMANCE_LINES,
    "investment_lines": INVESTMENT_LINES,
    "dca_lines": DCA_LINES,
    "volatility_lines": VOLATILITY_LINES,
    "correlation_appendix": CORRELATION_APPENDIX,
    "ingest_payloads": INGEST_PAYLOADS,
    "clean_prices": CLEAN_PRICES,
    "dedup_keep_last": DEDUP_KEEP_LAST,
    "null_counts": NULL_COUNTS,
    "non_positive_prices": NON_POSITIVE_PRICES,
    "duplicate_rows": DUPLICATE_ROWS,
    "missing_days": MISSING_DAYS,
    "quality_report": QUALITY_REPORT,
    "rejected_price_rows": REJECTED_PRICE_ROWS,
    "price_revisions": PRICE_REVISIONS,
    "unmapped_symbols": UNMAPPED_SYMBOLS,
    "calendar_attributes": CALENDAR_ATTRIBUTES,
    "daily_returns": DAILY_RETURNS,
    "rolling_returns": ROLLING_RETURNS,
    "rolling_volatility": ROLLING_VOLATILITY,
    "rolling_volatility_fast": ROLLING_VOLATILITY,
    "benchmark_align": BENCHMARK_ALIGN,
    "rolling_correlation": ROLLING_CORRELATION,
    "relative_performance": RELATIVE_PERFORMANCE,
    "build_metrics": BUILD_METRICS,
    "latest_snapshot": LATEST_SNAPSHOT,
    "latest_valid_per_asset": LATEST_VALID_PER_ASSET,
    "best_worst_vs_benchmark": BEST_WORST_VS_BENCHMARK,
    "volatility_ranking": VOLATILITY_RANKING,
    "correlation_ranking": CORRELATION_RANKING,
    "volatility_verdict": VOLATILITY_VERDICT,
    "asof_prices": ASOF_PRICES,
    "investment_value": INVESTMENT_VALUE,
    "one_year_value": ONE_YEAR_VALUE,
    "first_of_month": FIRST_OF_MONTH,
    "dca": DCA,
    "dca_per_asset": DCA_PER_ASSET,
    "dca_vs_lump_sum": DCA_VS_LUMP_SUM,
    "daily_close": DAILY_CLOSE,
    "constant_series": CONSTANT_SERIES,
    "payload_validate": PAYLOAD_VALIDATE,
    "bars_normalize": BARS_NORMALIZE,
    "bars_close_price": BARS_CLOSE_PRICE,
    "relabel_fx": RELABEL_FX,
    "chart_normalize": CHART_NORMALIZE,
    "dropped_bars": DROPPED_BARS,
    "return_outliers": RETURN_OUTLIERS,
    "stale_prices": STALE_PRICES,
    "close_reconciliation": CLOSE_RECONCILIATION,
    "landing_audit": LANDING_AUDIT,
    "investment_book": INVESTMENT_BOOK,
}
