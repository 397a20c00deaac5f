-- Per delivered file: rows, distinct exact rows and repeated rows.
WITH s AS (
  SELECT source_file, landed_at, "VendorID" AS vendor_id, "tpep_pickup_datetime" AS pickup_datetime, "tpep_dropoff_datetime" AS dropoff_datetime, "passenger_count" AS passenger_count, "trip_distance" AS trip_distance, "pickup_longitude" AS pickup_longitude, "pickup_latitude" AS pickup_latitude, "RatecodeID" AS rate_code_id, "store_and_fwd_flag" AS store_and_fwd_flag, "dropoff_longitude" AS dropoff_longitude, "dropoff_latitude" AS dropoff_latitude, "payment_type" AS payment_type, "fare_amount" AS fare_amount, "extra" AS extra, "mta_tax" AS mta_tax, "tip_amount" AS tip_amount, "tolls_amount" AS tolls_amount, "improvement_surcharge" AS improvement_surcharge, "total_amount" AS total_amount FROM trip_records
), l AS (
  SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, count(*) AS n, min(landed_at) AS landed_at FROM s GROUP BY ALL
)
SELECT source_file, min(landed_at) AS landed_at, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS repeated_rows
FROM l GROUP BY 1
