-- Clean trips over 3 sample standard deviations from their route's mean fare per kilometre.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(trim(pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?( [Uu][Tt][Cc]|Z)?') THEN try_cast(substr(trim(pickup_datetime), 1, 10) || ' ' || CASE WHEN length(trim(pickup_datetime)) >= 19 THEN substr(trim(pickup_datetime), 12, 8) ELSE '00:00:00' END || regexp_extract(trim(pickup_datetime), '^.{19}(\.[0-9]{1,6})', 1) AS TIMESTAMP) END AS pickup_ts FROM ride_records),
f AS (SELECT *, pickup_ts IS NULL AS bad_time,
    (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0) AS bad_fare,
    (passenger_count IS NULL OR isnan(passenger_count) OR isinf(passenger_count) OR passenger_count < 1 OR passenger_count <> round(passenger_count)) AS bad_passengers,
    (pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
      OR NOT (pickup_longitude BETWEEN -180 AND 180) OR NOT (dropoff_longitude BETWEEN -180 AND 180)
      OR NOT (pickup_latitude BETWEEN -90 AND 90) OR NOT (dropoff_latitude BETWEEN -90 AND 90)
      OR (pickup_longitude = 0 AND pickup_latitude = 0) OR (dropoff_longitude = 0 AND dropoff_latitude = 0)) AS bad_coords FROM t),
c AS (SELECT key, fare_amount,
        CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS pickup_cell_lon, CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS pickup_cell_lat,
        CAST(floor(dropoff_longitude / 0.01) AS BIGINT) AS dropoff_cell_lon, CAST(floor(dropoff_latitude / 0.01) AS BIGINT) AS dropoff_cell_lat,
        2 * 6371.0088 * asin(sqrt(pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
          + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2))) AS distance_km
      FROM f WHERE NOT (bad_time OR bad_fare OR bad_passengers OR bad_coords)),
r AS (SELECT *, fare_amount / distance_km AS fare_per_km FROM c WHERE distance_km > 0),
s AS (SELECT pickup_cell_lon, pickup_cell_lat, dropoff_cell_lon, dropoff_cell_lat, count(*) AS route_trips,
             avg(fare_per_km) AS route_mean, stddev_samp(fare_per_km) AS route_std
      FROM r GROUP BY 1, 2, 3, 4 HAVING stddev_samp(fare_per_km) > 0),
j AS (SELECT r.*, s.route_trips, s.route_mean, s.route_std, (r.fare_per_km - s.route_mean) / s.route_std AS z_score
      FROM r JOIN s USING (pickup_cell_lon, pickup_cell_lat, dropoff_cell_lon, dropoff_cell_lat))
SELECT key, pickup_cell_lon, pickup_cell_lat, dropoff_cell_lon, dropoff_cell_lat, fare_amount, distance_km, fare_per_km,
       route_trips, route_mean, route_std, z_score
FROM j WHERE abs(z_score) > 3.0
