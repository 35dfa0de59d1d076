-- Daily revenue by the written ride date; unreadable dates form a null row.
SELECT CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date, count(*) AS total_rides, sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket, avg(passenger_count) AS avg_passenger
FROM ride_records GROUP BY 1
