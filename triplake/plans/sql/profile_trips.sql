WITH n AS (
  UNPIVOT (SELECT fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM ride_records)
  ON fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count INTO NAME column_name VALUE v),
f AS (SELECT *, CASE WHEN isfinite(v) THEN v END AS x FROM n),
t AS (UNPIVOT (SELECT key, pickup_datetime FROM ride_records) ON key, pickup_datetime INTO NAME column_name VALUE v),
r AS (SELECT count(*) AS total_rows FROM ride_records)
SELECT column_name, any_value(total_rows) AS total_rows, any_value(total_rows) - count(v) AS null_rows, count(DISTINCT v + 0.0) AS distinct_values,
  count(v) - count(x) AS not_finite_rows, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
  max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev, NULL AS min_length, NULL AS max_length
FROM f, r GROUP BY 1
UNION ALL
SELECT column_name, any_value(total_rows), any_value(total_rows) - count(v), count(DISTINCT v), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, min(length(v)), max(length(v))
FROM t, r GROUP BY 1
