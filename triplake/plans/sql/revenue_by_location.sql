-- Revenue by pickup grid cell of 0.01 degree.
SELECT CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS cell_lon, CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS cell_lat, count(*) AS total_rides, sum(fare_amount) AS total_revenue, avg(fare_amount) AS avg_ticket, avg(passenger_count) AS avg_passenger
FROM ride_records GROUP BY 1, 2
