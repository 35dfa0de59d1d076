-- Per processing date: rows, rows landed over a day after the ride date, largest lag.
WITH d AS (SELECT make_date(PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY) AS process_date, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM landed_rides)
SELECT process_date, count(*) AS total_rows, count_if(process_date - ride_date > 1) AS late_rows,
       CAST(max(process_date - ride_date) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1
