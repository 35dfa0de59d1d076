-- Every trip with its calendar-year week label.
WITH d AS (SELECT *, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM ride_records)
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, CASE WHEN ride_date IS NULL THEN '' ELSE CAST(year(ride_date) AS VARCHAR) || '-' || CAST(weekofyear(ride_date) AS VARCHAR) END AS week_of_year FROM d
