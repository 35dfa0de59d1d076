-- Rule failures per silver processing day, with each day's row count.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?( [Uu][Tt][Cc]|Z)?') THEN try_cast(substr(trim(pickup_datetime), 1, 10) || ' ' || CASE WHEN length(trim(pickup_datetime)) >= 19 THEN substr(trim(pickup_datetime), 12, 8) ELSE '00:00:00' END || regexp_extract(trim(pickup_datetime), '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) END AS pickup_ts FROM landed_rides),
f AS (SELECT *, pickup_ts IS NULL AS bad_time,
    (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0) AS bad_fare,
    (passenger_count IS NULL OR isnan(passenger_count) OR isinf(passenger_count) OR passenger_count < 1 OR passenger_count <> round(passenger_count)) AS bad_passengers,
    (pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
      OR NOT (pickup_longitude BETWEEN -180 AND 180) OR NOT (dropoff_longitude BETWEEN -180 AND 180)
      OR NOT (pickup_latitude BETWEEN -90 AND 90) OR NOT (dropoff_latitude BETWEEN -90 AND 90)
      OR (pickup_longitude = 0 AND pickup_latitude = 0) OR (dropoff_longitude = 0 AND dropoff_latitude = 0)) AS bad_coords FROM t),
c AS (SELECT PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY, count(*) AS total_rows,
             count_if(bad_time) AS bad_time, count_if(bad_fare) AS bad_fare,
             count_if(bad_passengers) AS bad_passengers, count_if(bad_coords) AS bad_coords
      FROM f GROUP BY 1, 2, 3)
SELECT PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY, rule, CAST(failed_rows AS BIGINT) AS failed_rows, total_rows
FROM c UNPIVOT (failed_rows FOR rule IN (bad_time, bad_fare, bad_passengers, bad_coords))
