-- Every silver row with its written ride date.
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, PROCESS_YEAR, PROCESS_MONTH, PROCESS_DAY, CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END AS ride_date FROM landed_rides
