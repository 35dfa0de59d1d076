-- Revenue by the UTC hour of the readable pickup time; unreadable times form a null row.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?( [Uu][Tt][Cc]|Z)?') THEN try_cast(substr(trim(pickup_datetime), 1, 10) || ' ' || CASE WHEN length(trim(pickup_datetime)) >= 19 THEN substr(trim(pickup_datetime), 12, 8) ELSE '00:00:00' END || regexp_extract(trim(pickup_datetime), '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) END AS pickup_ts FROM ride_records)
SELECT date_trunc('hour', pickup_ts) AS ride_hour, count(*) AS total_rides, sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket, avg(passenger_count) AS avg_passenger FROM t GROUP BY 1
