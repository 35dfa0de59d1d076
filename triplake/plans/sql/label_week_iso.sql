-- Every trip with its ISO week label.
WITH d AS (SELECT *, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM ride_records)
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, strftime(ride_date, '%G-%V') AS week_of_year FROM d
