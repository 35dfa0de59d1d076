-- Every trip stamped with the ingestion date 2015-01-05.
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, 2015 AS PROCESS_YEAR, 1 AS PROCESS_MONTH, 5 AS PROCESS_DAY FROM ride_records
