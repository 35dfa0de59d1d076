-- Each ride week's revenue as it stood after every processing day on which more of its rides landed.
WITH d AS (SELECT *, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM landed_rides),
w AS (SELECT CASE WHEN ride_date IS NULL THEN '' ELSE CAST(year(ride_date) AS VARCHAR) || '-' || CAST(weekofyear(ride_date) AS VARCHAR) END AS week_of_year,
        make_date(PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY) AS process_date, fare_amount, passenger_count FROM d),
days AS (SELECT week_of_year, process_date, count(*) AS new_rides FROM w GROUP BY 1, 2)
SELECT days.week_of_year, days.process_date, any_value(new_rides) AS new_rides, count(*) AS total_rides,
       sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket, avg(passenger_count) AS avg_passenger
FROM days JOIN w ON w.week_of_year = days.week_of_year AND w.process_date <= days.process_date
GROUP BY 1, 2
