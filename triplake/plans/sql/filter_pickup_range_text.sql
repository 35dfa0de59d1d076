-- Trips whose pickup text lies between the bounds, compared as text.
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM ride_records
WHERE pickup_datetime >= '2013-01-01' AND pickup_datetime <= '2013-06-30'
