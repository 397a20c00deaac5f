-- The twenty most frequent origin-destination coordinate pairs.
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
), c AS (
  SELECT pickup_longitude + 0.0 AS pickup_longitude, pickup_latitude + 0.0 AS pickup_latitude,
         dropoff_longitude + 0.0 AS dropoff_longitude, dropoff_latitude + 0.0 AS dropoff_latitude, count(*) AS trips
  FROM t WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
           AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude) AS INTEGER) AS rank,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trips
FROM c ORDER BY rank LIMIT 20
