-- Timed trips, mean, negative count and maximum of durations per pickup hour.
WITH d AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pick_hour,
         CAST(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS DECIMAL(38,6)) / 1000000 AS s
  FROM silver_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT pick_hour, count(*) AS timed_trips, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration_seconds,
       count(*) FILTER (WHERE s < 0) AS negative_durations, CAST(max(s) AS DOUBLE) AS max_duration_seconds
FROM d GROUP BY 1 ORDER BY 1
