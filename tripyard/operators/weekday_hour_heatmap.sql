-- Trips per pickup weekday (Monday 0) and hour.
SELECT CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pick_weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS pick_hour, count(*) AS trips
FROM silver_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
