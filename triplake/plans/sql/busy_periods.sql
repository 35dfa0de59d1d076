WITH t AS (SELECT key, trim(pickup_datetime, chr(160) || chr(9) || chr(10) || chr(13) || ' ') AS p, CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS cell_lon, CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS cell_lat
  FROM ride_records WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude) AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)),
r AS (SELECT *, try_cast(replace(regexp_replace(p, '( [uU][tT][cC]|Z)$', ''), 'T', ' ') AS TIMESTAMP) AS ts
  FROM t WHERE regexp_matches(p, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?( [uU][tT][cC]|Z)?$')),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins FROM r WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY cell_lon, cell_lat ORDER BY ts)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY cell_lon, cell_lat ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT cell_lon, cell_lat, min(ts) AS period_start, max(ts) AS period_end, count(DISTINCT key) AS total_rides
FROM n GROUP BY cell_lon, cell_lat, run HAVING count(DISTINCT key) >= 2
