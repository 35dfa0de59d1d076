-- Typed trip rows decoded from the ride topic's JSON payloads.
WITH m AS (SELECT * EXCLUDE (key), decode(value) AS txt FROM fare_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM m),
dec AS (SELECT *,
  json_extract_string(j, '$.key') AS key,
  CASE json_type(j, '$.fare_amount') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.fare_amount') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.fare_amount') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.fare_amount') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.fare_amount') AS DOUBLE) END AS fare_amount,
  json_extract_string(j, '$.pickup_datetime') AS pickup_datetime,
  CASE json_type(j, '$.pickup_longitude') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.pickup_longitude') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.pickup_longitude') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.pickup_longitude') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.pickup_longitude') AS DOUBLE) END AS pickup_longitude,
  CASE json_type(j, '$.pickup_latitude') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.pickup_latitude') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.pickup_latitude') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.pickup_latitude') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.pickup_latitude') AS DOUBLE) END AS pickup_latitude,
  CASE json_type(j, '$.dropoff_longitude') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.dropoff_longitude') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.dropoff_longitude') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.dropoff_longitude') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.dropoff_longitude') AS DOUBLE) END AS dropoff_longitude,
  CASE json_type(j, '$.dropoff_latitude') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.dropoff_latitude') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.dropoff_latitude') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.dropoff_latitude') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.dropoff_latitude') AS DOUBLE) END AS dropoff_latitude,
  CASE json_type(j, '$.passenger_count') WHEN 'VARCHAR' THEN CASE WHEN json_extract_string(j, '$.passenger_count') = 'NaN' THEN CAST('NaN' AS DOUBLE) END WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.passenger_count') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(j, '$.passenger_count') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.passenger_count') AS DOUBLE) END AS passenger_count
FROM j)
SELECT partition, "offset", key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM dec
