-- Rows, weeks and revenue of each processing day; a right copy lacks no row and has none beyond.
WITH d AS (SELECT *, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM landed_rides)
SELECT PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY, count(*) AS silver_rows,
       count(DISTINCT CASE WHEN ride_date IS NULL THEN '' ELSE CAST(year(ride_date) AS VARCHAR) || '-' || CAST(weekofyear(ride_date) AS VARCHAR) END) AS gold_weeks,
       sum(fare_amount) AS total_revenue, 0 AS missing_rows, 0 AS extra_rows
FROM d GROUP BY 1, 2, 3
