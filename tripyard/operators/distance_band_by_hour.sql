-- Trips per pickup hour and right-closed distance band.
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
), b AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pick_hour,
         CASE WHEN trip_distance > 0 AND trip_distance <= 1 THEN '0-1 mile'
              WHEN trip_distance > 1 AND trip_distance <= 2 THEN '1-2 miles'
              WHEN trip_distance > 2 AND trip_distance <= 5 THEN '2-5 miles'
              WHEN trip_distance > 5 AND trip_distance <= 10 THEN '5-10 miles'
              WHEN trip_distance > 10 THEN '10+ miles' END AS distance_category
  FROM t WHERE pickup_datetime IS NOT NULL
)
SELECT pick_hour, distance_category, count(*) AS trips FROM b
WHERE distance_category IS NOT NULL GROUP BY 1, 2
