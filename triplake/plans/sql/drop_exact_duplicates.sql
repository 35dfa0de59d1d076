-- Distinct trip rows.
SELECT DISTINCT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM ride_records
