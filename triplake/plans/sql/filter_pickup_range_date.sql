-- Trips whose written ride date lies between the two dates, both included.
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM ride_records
WHERE CASE WHEN regexp_matches(trim(pickup_datetime), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN try_cast(substr(trim(pickup_datetime), 1, 10) AS DATE) END BETWEEN DATE '2013-01-01' AND DATE '2013-06-30'
