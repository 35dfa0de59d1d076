-- One calendar row per pickup date of the clean trips.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?( [Uu][Tt][Cc]|Z)?') THEN try_cast(substr(trim(pickup_datetime), 1, 10) || ' ' || CASE WHEN length(trim(pickup_datetime)) >= 19 THEN substr(trim(pickup_datetime), 12, 8) ELSE '00:00:00' END || regexp_extract(trim(pickup_datetime), '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) END AS pickup_ts FROM ride_records),
f AS (SELECT *, pickup_ts IS NULL AS bad_time,
    (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0) AS bad_fare,
    (passenger_count IS NULL OR isnan(passenger_count) OR isinf(passenger_count) OR passenger_count < 1 OR passenger_count <> round(passenger_count)) AS bad_passengers,
    (pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
      OR NOT (pickup_longitude BETWEEN -180 AND 180) OR NOT (dropoff_longitude BETWEEN -180 AND 180)
      OR NOT (pickup_latitude BETWEEN -90 AND 90) OR NOT (dropoff_latitude BETWEEN -90 AND 90)
      OR (pickup_longitude = 0 AND pickup_latitude = 0) OR (dropoff_longitude = 0 AND dropoff_latitude = 0)) AS bad_coords FROM t),
d AS (SELECT DISTINCT CAST(pickup_ts AS DATE) AS ride_date FROM f WHERE NOT (bad_time OR bad_fare OR bad_passengers OR bad_coords))
SELECT CAST(strftime(ride_date, '%Y%m%d') AS INTEGER) AS date_key, ride_date,
       CAST(year(ride_date) AS INTEGER) AS year, CAST(month(ride_date) AS INTEGER) AS month, CAST(day(ride_date) AS INTEGER) AS day_of_month,
       CAST(isoyear(ride_date) AS INTEGER) AS iso_year, CAST(weekofyear(ride_date) AS INTEGER) AS iso_week,
       CAST(isodow(ride_date) AS INTEGER) AS day_of_week, strftime(ride_date, '%G-%V') AS week_label
FROM d
