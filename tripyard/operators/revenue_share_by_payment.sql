-- Revenue per payment label and its share of labelled revenue.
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
), r AS (
  SELECT CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_desc,
         coalesce(sum(CAST(total_amount AS DECIMAL(38,12))), 0) AS exact
  FROM t WHERE (CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END) IS NOT NULL GROUP BY 1
)
SELECT payment_type_desc, CAST(exact AS DOUBLE) AS total_amount,
       CASE WHEN sum(exact) OVER () <> 0 THEN CAST(exact AS DOUBLE) / CAST(sum(exact) OVER () AS DOUBLE) END AS share
FROM r ORDER BY 1
