-- Distinct typed trips with delivery count and first arrival.
WITH s AS (
  SELECT source_file, landed_at, "VendorID" AS vendor_id, "tpep_pickup_datetime" AS pickup_datetime, "tpep_dropoff_datetime" AS dropoff_datetime, "passenger_count" AS passenger_count, "trip_distance" AS trip_distance, "pickup_longitude" AS pickup_longitude, "pickup_latitude" AS pickup_latitude, "RatecodeID" AS rate_code_id, "store_and_fwd_flag" AS store_and_fwd_flag, "dropoff_longitude" AS dropoff_longitude, "dropoff_latitude" AS dropoff_latitude, "payment_type" AS payment_type, "fare_amount" AS fare_amount, "extra" AS extra, "mta_tax" AS mta_tax, "tip_amount" AS tip_amount, "tolls_amount" AS tolls_amount, "improvement_surcharge" AS improvement_surcharge, "total_amount" AS total_amount FROM trip_records
), k AS (
  SELECT *,
    CASE WHEN trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_vendor_id,
    CASE WHEN trim(pickup_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(pickup_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(pickup_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_pickup_datetime,
    CASE WHEN trim(dropoff_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(dropoff_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(dropoff_datetime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_dropoff_datetime,
    CASE WHEN trim(passenger_count, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(passenger_count, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(passenger_count, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_passenger_count,
    CASE WHEN trim(trip_distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(trip_distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(trip_distance, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_trip_distance,
    CASE WHEN trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(pickup_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_pickup_longitude,
    CASE WHEN trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(pickup_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_pickup_latitude,
    CASE WHEN trim(rate_code_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(rate_code_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(rate_code_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_rate_code_id,
    CASE WHEN trim(store_and_fwd_flag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(store_and_fwd_flag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(store_and_fwd_flag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_store_and_fwd_flag,
    CASE WHEN trim(dropoff_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(dropoff_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(dropoff_longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_dropoff_longitude,
    CASE WHEN trim(dropoff_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(dropoff_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(dropoff_latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_dropoff_latitude,
    CASE WHEN trim(payment_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(payment_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(payment_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_payment_type,
    CASE WHEN trim(fare_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(fare_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(fare_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_fare_amount,
    CASE WHEN trim(extra, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(extra, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(extra, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_extra,
    CASE WHEN trim(mta_tax, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(mta_tax, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(mta_tax, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_mta_tax,
    CASE WHEN trim(tip_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(tip_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(tip_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_tip_amount,
    CASE WHEN trim(tolls_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(tolls_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(tolls_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_tolls_amount,
    CASE WHEN trim(improvement_surcharge, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(improvement_surcharge, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(improvement_surcharge, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_improvement_surcharge,
    CASE WHEN trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' OR upper(trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('NA', 'N/A', 'NAN', 'NULL', 'NONE') THEN NULL ELSE trim(total_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS k_total_amount
  FROM s
), v AS (
  SELECT *,
    CASE WHEN (CASE WHEN regexp_full_match(k_vendor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_vendor_id AS DECIMAL(38,18)) END) = floor((CASE WHEN regexp_full_match(k_vendor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_vendor_id AS DECIMAL(38,18)) END)) AND (CASE WHEN regexp_full_match(k_vendor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_vendor_id AS DECIMAL(38,18)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN regexp_full_match(k_vendor_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_vendor_id AS DECIMAL(38,18)) END) AS INTEGER) END AS v_vendor_id,
    CASE WHEN regexp_full_match(k_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(k_pickup_datetime, 'T', ' ') AS TIMESTAMP) END AS v_pickup_datetime,
    CASE WHEN regexp_full_match(k_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(k_dropoff_datetime, 'T', ' ') AS TIMESTAMP) END AS v_dropoff_datetime,
    CASE WHEN (CASE WHEN regexp_full_match(k_passenger_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_passenger_count AS DECIMAL(38,18)) END) = floor((CASE WHEN regexp_full_match(k_passenger_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_passenger_count AS DECIMAL(38,18)) END)) AND (CASE WHEN regexp_full_match(k_passenger_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_passenger_count AS DECIMAL(38,18)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN regexp_full_match(k_passenger_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_passenger_count AS DECIMAL(38,18)) END) AS INTEGER) END AS v_passenger_count,
    CASE WHEN regexp_full_match(k_trip_distance, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_trip_distance AS DOUBLE) END AS v_trip_distance,
    CASE WHEN regexp_full_match(k_pickup_longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_pickup_longitude AS DOUBLE) END AS v_pickup_longitude,
    CASE WHEN regexp_full_match(k_pickup_latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_pickup_latitude AS DOUBLE) END AS v_pickup_latitude,
    CASE WHEN (CASE WHEN regexp_full_match(k_rate_code_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_rate_code_id AS DECIMAL(38,18)) END) = floor((CASE WHEN regexp_full_match(k_rate_code_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_rate_code_id AS DECIMAL(38,18)) END)) AND (CASE WHEN regexp_full_match(k_rate_code_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_rate_code_id AS DECIMAL(38,18)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN regexp_full_match(k_rate_code_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_rate_code_id AS DECIMAL(38,18)) END) AS INTEGER) END AS v_rate_code_id,
    k_store_and_fwd_flag AS v_store_and_fwd_flag,
    CASE WHEN regexp_full_match(k_dropoff_longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_dropoff_longitude AS DOUBLE) END AS v_dropoff_longitude,
    CASE WHEN regexp_full_match(k_dropoff_latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_dropoff_latitude AS DOUBLE) END AS v_dropoff_latitude,
    CASE WHEN (CASE WHEN regexp_full_match(k_payment_type, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_payment_type AS DECIMAL(38,18)) END) = floor((CASE WHEN regexp_full_match(k_payment_type, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_payment_type AS DECIMAL(38,18)) END)) AND (CASE WHEN regexp_full_match(k_payment_type, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_payment_type AS DECIMAL(38,18)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN regexp_full_match(k_payment_type, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_payment_type AS DECIMAL(38,18)) END) AS INTEGER) END AS v_payment_type,
    CASE WHEN regexp_full_match(k_fare_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_fare_amount AS DOUBLE) END AS v_fare_amount,
    CASE WHEN regexp_full_match(k_extra, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_extra AS DOUBLE) END AS v_extra,
    CASE WHEN regexp_full_match(k_mta_tax, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_mta_tax AS DOUBLE) END AS v_mta_tax,
    CASE WHEN regexp_full_match(k_tip_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_tip_amount AS DOUBLE) END AS v_tip_amount,
    CASE WHEN regexp_full_match(k_tolls_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_tolls_amount AS DOUBLE) END AS v_tolls_amount,
    CASE WHEN regexp_full_match(k_improvement_surcharge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_improvement_surcharge AS DOUBLE) END AS v_improvement_surcharge,
    CASE WHEN regexp_full_match(k_total_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(k_total_amount AS DOUBLE) END AS v_total_amount
  FROM k
), p AS (
  SELECT *, list_filter([CASE WHEN (k_dropoff_datetime IS NOT NULL AND v_dropoff_datetime IS NULL) THEN 'dropoff_datetime' END, CASE WHEN (k_dropoff_latitude IS NOT NULL AND v_dropoff_latitude IS NULL) THEN 'dropoff_latitude' END, CASE WHEN (k_dropoff_longitude IS NOT NULL AND v_dropoff_longitude IS NULL) THEN 'dropoff_longitude' END, CASE WHEN (k_extra IS NOT NULL AND v_extra IS NULL) THEN 'extra' END, CASE WHEN (k_fare_amount IS NOT NULL AND v_fare_amount IS NULL) THEN 'fare_amount' END, CASE WHEN (k_improvement_surcharge IS NOT NULL AND v_improvement_surcharge IS NULL) THEN 'improvement_surcharge' END, CASE WHEN (k_mta_tax IS NOT NULL AND v_mta_tax IS NULL) THEN 'mta_tax' END, CASE WHEN v_passenger_count IS NULL THEN 'passenger_count' END, CASE WHEN v_payment_type IS NULL THEN 'payment_type' END, CASE WHEN (k_pickup_datetime IS NOT NULL AND v_pickup_datetime IS NULL) THEN 'pickup_datetime' END, CASE WHEN (k_pickup_latitude IS NOT NULL AND v_pickup_latitude IS NULL) THEN 'pickup_latitude' END, CASE WHEN (k_pickup_longitude IS NOT NULL AND v_pickup_longitude IS NULL) THEN 'pickup_longitude' END, CASE WHEN v_rate_code_id IS NULL THEN 'rate_code_id' END, CASE WHEN false THEN 'store_and_fwd_flag' END, CASE WHEN (k_tip_amount IS NOT NULL AND v_tip_amount IS NULL) THEN 'tip_amount' END, CASE WHEN (k_tolls_amount IS NOT NULL AND v_tolls_amount IS NULL) THEN 'tolls_amount' END, CASE WHEN (k_total_amount IS NOT NULL AND v_total_amount IS NULL) THEN 'total_amount' END, CASE WHEN (k_trip_distance IS NOT NULL AND v_trip_distance IS NULL) THEN 'trip_distance' END, CASE WHEN v_vendor_id IS NULL THEN 'vendor_id' END], lambda x: x IS NOT NULL) AS errors FROM v
), d AS (
  SELECT v_vendor_id AS vendor_id, v_pickup_datetime AS pickup_datetime, v_dropoff_datetime AS dropoff_datetime, v_passenger_count AS passenger_count, v_trip_distance + 0.0 AS trip_distance, v_pickup_longitude + 0.0 AS pickup_longitude, v_pickup_latitude + 0.0 AS pickup_latitude, v_rate_code_id AS rate_code_id, v_store_and_fwd_flag AS store_and_fwd_flag, v_dropoff_longitude + 0.0 AS dropoff_longitude, v_dropoff_latitude + 0.0 AS dropoff_latitude, v_payment_type AS payment_type, v_fare_amount + 0.0 AS fare_amount, v_extra + 0.0 AS extra, v_mta_tax + 0.0 AS mta_tax, v_tip_amount + 0.0 AS tip_amount, v_tolls_amount + 0.0 AS tolls_amount, v_improvement_surcharge + 0.0 AS improvement_surcharge, v_total_amount + 0.0 AS total_amount, landed_at FROM p WHERE len(errors) = 0
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, count(*) AS copies, min(landed_at) AS first_landed_at FROM d GROUP BY ALL
