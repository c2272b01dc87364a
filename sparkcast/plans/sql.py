"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables
registered as views under their own names. Tests compare each job with its statement."""

from __future__ import annotations

# Typed, de-duplicated minute readings (shared prefix of the meter statements).
_METER_TYPED = """
WITH typed AS (
  SELECT DISTINCT meter_id,
    try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') AS ts,
    TRY_CAST(NULLIF(trim(global_active_power), '?') AS DOUBLE) AS global_active_power,
    TRY_CAST(NULLIF(trim(global_reactive_power), '?') AS DOUBLE) AS global_reactive_power,
    TRY_CAST(NULLIF(trim(voltage), '?') AS DOUBLE) AS voltage,
    TRY_CAST(NULLIF(trim(global_intensity), '?') AS DOUBLE) AS global_intensity,
    TRY_CAST(NULLIF(trim(sub_metering_1), '?') AS DOUBLE) AS sub_metering_1,
    TRY_CAST(NULLIF(trim(sub_metering_2), '?') AS DOUBLE) AS sub_metering_2,
    TRY_CAST(NULLIF(trim(sub_metering_3), '?') AS DOUBLE) AS sub_metering_3
  FROM meter_readings
  WHERE try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S') IS NOT NULL
)"""

# Dense 2-hour global active power per meter: meter_id, bucket, value, pos, n.
_METER_ACTIVE = _METER_TYPED + """,
sums AS (
  SELECT meter_id, time_bucket(INTERVAL 2 HOUR, ts) AS bucket,
         coalesce(sum(global_active_power), 0) AS value
  FROM typed GROUP BY ALL
),
bounds AS (SELECT meter_id, min(bucket) AS lo, max(bucket) AS hi FROM sums GROUP BY ALL),
grid AS (
  SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 2 HOUR)) AS bucket FROM bounds
),
active AS (
  SELECT g.meter_id, g.bucket, coalesce(s.value, 0) AS value,
         row_number() OVER (PARTITION BY g.meter_id ORDER BY g.bucket) - 1 AS pos,
         count(*) OVER (PARTITION BY g.meter_id) AS n
  FROM grid g LEFT JOIN sums s USING (meter_id, bucket)
)"""

METER_MISSING_PERCENT = _METER_TYPED + """,
pct AS (
  SELECT 100 * avg(CAST(global_active_power IS NULL AS DOUBLE)) AS global_active_power,
         100 * avg(CAST(global_reactive_power IS NULL AS DOUBLE)) AS global_reactive_power,
         100 * avg(CAST(voltage IS NULL AS DOUBLE)) AS voltage,
         100 * avg(CAST(global_intensity IS NULL AS DOUBLE)) AS global_intensity,
         100 * avg(CAST(sub_metering_1 IS NULL AS DOUBLE)) AS sub_metering_1,
         100 * avg(CAST(sub_metering_2 IS NULL AS DOUBLE)) AS sub_metering_2,
         100 * avg(CAST(sub_metering_3 IS NULL AS DOUBLE)) AS sub_metering_3
  FROM typed
),
long AS (UNPIVOT pct ON COLUMNS(*) INTO NAME measure VALUE missing_pct)
SELECT measure, missing_pct FROM long
UNION ALL SELECT 'all', avg(missing_pct) FROM long
"""

METER_UNMETERED_WH = _METER_TYPED + """
SELECT meter_id, ts,
       global_active_power * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS unmetered_wh
FROM typed
"""

METER_BUCKET_DIFFERENCES = _METER_ACTIVE + """
SELECT meter_id, bucket, value - lag(value) OVER (PARTITION BY meter_id ORDER BY bucket) AS diff
FROM active QUALIFY pos >= 1
"""

METER_FRACTION_SPLIT = _METER_ACTIVE + """
SELECT meter_id, bucket,
  CASE WHEN pos < ((n * 7) // 10) * 4 // 5 THEN 'fit'
       WHEN pos < (n * 7) // 10 THEN 'validation' ELSE 'test' END AS split
FROM active
"""

METER_SEASONAL_LAG_VALUES = _METER_ACTIVE + """
SELECT meter_id, bucket, value,
  lag(value, 12) OVER w AS lag_day, lag(value, 84) OVER w AS lag_week, lag(value, 360) OVER w AS lag_month
FROM active WINDOW w AS (PARTITION BY meter_id ORDER BY bucket)
"""

METER_ONE_LAG_AR_SCORES = _METER_ACTIVE + """,
d AS (
  SELECT *, value - lag(value) OVER w AS d, lag(value) OVER w AS prev,
         pos < (n * 7) // 10 AS train
  FROM active WINDOW w AS (PARTITION BY meter_id ORDER BY bucket)
),
x AS (
  SELECT *, CASE WHEN pos >= 1 THEN coalesce(lag(d) OVER (PARTITION BY meter_id ORDER BY bucket), 0) END AS x
  FROM d
),
fit AS (
  SELECT meter_id,
    CASE WHEN var_pop(x) FILTER (WHERE train AND d IS NOT NULL) > 0
         THEN regr_slope(d, x) FILTER (WHERE train) END AS slope,
    CASE WHEN var_pop(x) FILTER (WHERE train AND d IS NOT NULL) > 0
         THEN regr_intercept(d, x) FILTER (WHERE train) END AS intercept
  FROM x GROUP BY meter_id
),
scored AS (
  SELECT x.meter_id, x.value AS y, x.prev + f.intercept + f.slope * x.x AS p, x.train
  FROM x JOIN fit f USING (meter_id)
)
SELECT f.meter_id, f.slope, f.intercept,
  sqrt(avg((p - y) * (p - y)) FILTER (WHERE NOT train)) AS rmse,
  median(abs(p - y)) FILTER (WHERE NOT train) AS median_abs_error,
  CASE WHEN max(y) FILTER (WHERE NOT train) - min(y) FILTER (WHERE NOT train) <> 0 THEN
    100 * sqrt(avg((p - y) * (p - y)) FILTER (WHERE NOT train))
    / (max(y) FILTER (WHERE NOT train) - min(y) FILTER (WHERE NOT train)) END AS nrmse,
  CASE WHEN max(y) FILTER (WHERE NOT train) - min(y) FILTER (WHERE NOT train) <> 0 THEN
    100 * median(abs(p - y)) FILTER (WHERE NOT train)
    / (max(y) FILTER (WHERE NOT train) - min(y) FILTER (WHERE NOT train)) END AS nmad
FROM fit f JOIN scored s USING (meter_id)
GROUP BY f.meter_id, f.slope, f.intercept
"""

ENDPOINT_REQUEST_AUDIT = """
SELECT request_id, count(*) AS attempts, min(called_at) AS first_called_at,
       arg_max(status, (called_at, call_id)) AS final_status,
       bool_or(status = 200) AS succeeded, sum(latency_ms) AS total_latency_ms
FROM endpoint_calls GROUP BY request_id
"""

TRADE_FILE_COUNTS = """
WITH reps AS (
  SELECT source_file, sum(c - 1) AS repeated
  FROM (SELECT *, count(*) AS c FROM trade_bins GROUP BY ALL) GROUP BY source_file
)
SELECT t.source_file, count(*) AS rows,
  count(*) FILTER (WHERE extra IS NOT NULL) AS overlong,
  count(*) FILTER (WHERE extra IS NULL AND date <> substr(t.source_file, 1, 10)) AS stray_date,
  coalesce(any_value(r.repeated), 0) AS repeated,
  count(*) FILTER (WHERE extra IS NULL AND date = substr(t.source_file, 1, 10)
      AND CAST(substr(time, 1, 2) AS INT) < CAST(regexp_extract(t.source_file, '(\\d{2})\\.csv$', 1) AS INT)) AS late
FROM trade_bins t LEFT JOIN reps r USING (source_file)
GROUP BY t.source_file
"""

_TRADE_VALID = """
WITH valid AS (
  SELECT venue, trim(mnemonic) AS mnemonic,
         strptime(date || ' ' || time, '%Y-%m-%d %H:%M') AS ts,
         start_price, max_price, min_price, end_price, traded_volume, number_of_trades,
         min(source_file) AS source_file
  FROM trade_bins
  WHERE extra IS NULL AND date = substr(source_file, 1, 10)
  GROUP BY ALL
)"""

TRADE_SECURITY_SUMMARY = _TRADE_VALID + """
SELECT mnemonic, count(*) AS rows, min(start_price) AS min_start_price, max(start_price) AS max_start_price,
       max(traded_volume) AS max_volume, count(DISTINCT venue) AS venues
FROM valid GROUP BY mnemonic
"""

TRADE_FIRST_BINS = _TRADE_VALID + """
SELECT venue, CAST(rank AS INT) AS rank, ts, mnemonic, start_price, traded_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY venue ORDER BY ts, mnemonic, source_file) AS rank FROM valid
) WHERE rank <= 5
"""

TABULAR_CLASS_MEANS = """
SELECT label, count(*) AS n_rows, avg(f1) AS mean_f1, avg(f2) AS mean_f2, avg(f3) AS mean_f3, avg(f4) AS mean_f4
FROM tabular_rows WHERE starts_with(file_name, 'train/') GROUP BY label
"""

TABULAR_POSITIONAL_BLOCKS = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS pos
  FROM tabular_rows WHERE starts_with(file_name, 'train/')
), k AS (
  SELECT *, max(pos) OVER (PARTITION BY file_name) AS last_pos FROM p WHERE pos % 50 BETWEEN 40 AND 49
)
SELECT file_name, line_no, label, f1, f2, f3, f4 FROM k WHERE pos < last_pos
"""

PANEL_SERIES_EXTENTS = """
WITH v AS (
  SELECT file_id, CAST(s.pos - 1 AS INT) AS series, TRY_CAST(NULLIF(trim(s.f), '') AS DOUBLE) AS value
  FROM load_panel, unnest(string_split(line, ',')) WITH ORDINALITY AS s(f, pos)
)
SELECT file_id, series, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, coalesce(bool_and(value = 0), true) AS all_zero
FROM v GROUP BY ALL
"""

IMAGE_SPLIT_LABEL_COUNTS = """
WITH names AS (
  SELECT line_no AS label, substr(line, instr(line, ' ') + 1) AS name
  FROM class_names WHERE label_set = 'apparel'
)
SELECT i.split, i.label, any_value(n.name) AS name, count(*) AS n_images
FROM images i LEFT JOIN names n ON i.label = n.label GROUP BY i.split, i.label
"""

CLASS_NAME_PARTS = """
SELECT label_set, CAST(line_no AS INT) AS class_id,
       substr(line, 1, instr(line, ' ') - 1) AS token, substr(line, instr(line, ' ') + 1) AS name
FROM class_names
"""

TRAINING_THROUGHPUT = """
WITH l AS (SELECT DISTINCT ON (run_id, line_no) * FROM trainer_log)
SELECT run_id,
  count(*) FILTER (WHERE regexp_matches(line, 'speed=[-+0-9.eE]+\\s*samples/s')) AS batch_lines,
  avg(TRY_CAST(regexp_extract(line, 'speed=([-+0-9.eE]+)\\s*samples/s', 1) AS DOUBLE)) AS mean_speed,
  min(TRY_CAST(regexp_extract(line, 'speed=([-+0-9.eE]+)\\s*samples/s', 1) AS DOUBLE)) AS min_speed,
  max(TRY_CAST(regexp_extract(line, 'speed=([-+0-9.eE]+)\\s*samples/s', 1) AS DOUBLE)) AS max_speed,
  epoch_us(max(logged_at)) / 1e6 - epoch_us(min(logged_at)) / 1e6 AS duration_s
FROM l GROUP BY run_id
"""

REFERENCE_SQL = {
    "meter_missing_rate": METER_MISSING_PERCENT,
    "meter_unmetered_energy": METER_UNMETERED_WH,
    "meter_difference": METER_BUCKET_DIFFERENCES,
    "meter_split_fraction": METER_FRACTION_SPLIT,
    "meter_seasonal_lags": METER_SEASONAL_LAG_VALUES,
    "meter_ar_forecast": METER_ONE_LAG_AR_SCORES,
    "tabular_class_summary": TABULAR_CLASS_MEANS,
    "tabular_take_blocks": TABULAR_POSITIONAL_BLOCKS,
    "load_series_extents": PANEL_SERIES_EXTENTS,
}
