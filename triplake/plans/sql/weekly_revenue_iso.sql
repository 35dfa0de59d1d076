-- Weekly revenue by ISO week-numbering year and two-digit ISO week.
WITH d AS (SELECT *, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM ride_records)
SELECT strftime(ride_date, '%G-%V') AS week_of_year, count(*) AS total_rides, sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket, avg(passenger_count) AS avg_passenger
FROM d GROUP BY 1
