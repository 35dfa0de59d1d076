-- Monthly revenue by processing month of the silver rows, with the share of unreadable ride dates.
SELECT PROCESS_YEAR, PROCESS_MONTH, count(*) AS total_rides, sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket,
       avg(CASE WHEN (CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END) IS NULL THEN 1.0 ELSE 0.0 END) AS unreadable_share
FROM landed_rides GROUP BY 1, 2
