-- Non-empty payloads that are not one JSON object or give a trip field a value of the wrong JSON type.
WITH m AS (SELECT partition, "offset", decode(value) AS txt FROM fare_messages WHERE value IS NOT NULL AND octet_length(value) > 0),
c AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS valid_txt FROM m),
o AS (SELECT *, CASE WHEN json_type(valid_txt) = 'OBJECT' THEN CAST(valid_txt AS JSON) END AS j FROM c)
SELECT partition, "offset", txt AS value FROM o
WHERE j IS NULL
   OR coalesce(json_type(j, '$.key') IN ('OBJECT', 'ARRAY'), false) OR coalesce(json_type(j, '$.pickup_datetime') IN ('OBJECT', 'ARRAY'), false)
   OR coalesce(json_type(j, '$.fare_amount') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') <> 'NaN'), false) OR coalesce(json_type(j, '$.pickup_longitude') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.pickup_longitude') = 'VARCHAR' AND json_extract_string(j, '$.pickup_longitude') <> 'NaN'), false) OR coalesce(json_type(j, '$.pickup_latitude') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.pickup_latitude') = 'VARCHAR' AND json_extract_string(j, '$.pickup_latitude') <> 'NaN'), false)
   OR coalesce(json_type(j, '$.dropoff_longitude') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.dropoff_longitude') = 'VARCHAR' AND json_extract_string(j, '$.dropoff_longitude') <> 'NaN'), false) OR coalesce(json_type(j, '$.dropoff_latitude') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.dropoff_latitude') = 'VARCHAR' AND json_extract_string(j, '$.dropoff_latitude') <> 'NaN'), false) OR coalesce(json_type(j, '$.passenger_count') IN ('OBJECT', 'ARRAY') OR (json_type(j, '$.passenger_count') = 'VARCHAR' AND json_extract_string(j, '$.passenger_count') <> 'NaN'), false)
