-- Typed trips decoded from the untyped feed's taxi events.
WITH c AS (SELECT feed_seq,
   json_extract_string(data, '$.key') AS key, json_extract_string(data, '$.fare_amount') AS fare_amount,
   json_extract_string(data, '$.pickup_datetime') AS pickup_datetime,
   json_extract_string(data, '$.pickup_longitude') AS pickup_longitude, json_extract_string(data, '$.pickup_latitude') AS pickup_latitude,
   json_extract_string(data, '$.dropoff_longitude') AS dropoff_longitude, json_extract_string(data, '$.dropoff_latitude') AS dropoff_latitude,
   json_extract_string(data, '$.passenger_count') AS passenger_count
 FROM feed_events WHERE event_type = 'taxi_event'),
typed AS (SELECT feed_seq, c.key, CASE WHEN trim(c.fare_amount) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.fare_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.fare_amount) AS DOUBLE) END AS fare_amount, c.pickup_datetime, CASE WHEN trim(c.pickup_longitude) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.pickup_longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.pickup_longitude) AS DOUBLE) END AS pickup_longitude, CASE WHEN trim(c.pickup_latitude) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.pickup_latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.pickup_latitude) AS DOUBLE) END AS pickup_latitude, CASE WHEN trim(c.dropoff_longitude) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.dropoff_longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.dropoff_longitude) AS DOUBLE) END AS dropoff_longitude, CASE WHEN trim(c.dropoff_latitude) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.dropoff_latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.dropoff_latitude) AS DOUBLE) END AS dropoff_latitude, CASE WHEN trim(c.passenger_count) = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(trim(c.passenger_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c.passenger_count) AS DOUBLE) END AS passenger_count FROM c)
SELECT feed_seq, key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM typed
