-- Trips with both points inside the city box.
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM ride_records WHERE (pickup_longitude BETWEEN -74.00 AND -73.95 AND pickup_latitude BETWEEN 40.70 AND 40.80) AND (dropoff_longitude BETWEEN -74.00 AND -73.95 AND dropoff_latitude BETWEEN 40.70 AND 40.80)
