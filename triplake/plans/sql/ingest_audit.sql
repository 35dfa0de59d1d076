-- Outcome of every topic message in an ingest of pickups from 2013-01-01 to 2013-06-30, per topic partition.
WITH m AS (SELECT partition, decode(value) AS txt FROM fare_messages),
j AS (SELECT partition, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM m),
p AS (SELECT partition, j IS NULL AS unreadable, json_extract_string(j, '$.pickup_datetime') AS pickup FROM j)
SELECT partition, count(*) AS messages,
       count(*) FILTER (pickup >= '2013-01-01' AND pickup <= '2013-06-30') AS landed,
       count(*) FILTER (NOT (pickup >= '2013-01-01' AND pickup <= '2013-06-30')) AS out_of_range,
       count(*) FILTER (NOT unreadable AND pickup IS NULL) AS no_pickup_time,
       count(*) FILTER (unreadable) AS unreadable
FROM p GROUP BY 1
