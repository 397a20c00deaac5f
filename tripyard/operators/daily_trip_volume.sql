-- Trips, revenue and mean distance per pickup date.
WITH t AS (
  SELECT * REPLACE (
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END AS pickup_longitude,
    CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END AS pickup_latitude,
    CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END AS dropoff_longitude,
    CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END AS dropoff_latitude,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
    CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount)
  FROM silver_trips
)
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS revenue,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,12))) AS DOUBLE) / count(trip_distance) AS avg_trip_distance
FROM t WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
