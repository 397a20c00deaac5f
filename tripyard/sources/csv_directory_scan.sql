-- One text row per non-empty data line of in-scope landed files, columns bound by header name.
WITH f AS (
  SELECT path, list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')) AS lines
  FROM landed_files WHERE regexp_full_match(path, 'incoming/[^/]+/[^/]+\.csv')
), h AS (
  SELECT path, list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS header,
         unnest(list_filter(lines[2:], lambda x: x <> '')) AS line
  FROM f
), r AS (
  SELECT path, header, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS fields FROM h
)
SELECT path,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'VendorID'), 0) > 0 THEN fields[coalesce(list_position(header, 'VendorID'), 0)] END) END) END AS vendor_id,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_pickup_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_pickup_datetime'), 0)] END) END) END AS pickup_datetime,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tpep_dropoff_datetime'), 0) > 0 THEN fields[coalesce(list_position(header, 'tpep_dropoff_datetime'), 0)] END) END) END AS dropoff_datetime,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[coalesce(list_position(header, 'passenger_count'), 0)] END) END) END AS passenger_count,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'trip_distance'), 0) > 0 THEN fields[coalesce(list_position(header, 'trip_distance'), 0)] END) END) END AS trip_distance,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_longitude'), 0)] END) END) END AS pickup_longitude,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'pickup_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'pickup_latitude'), 0)] END) END) END AS pickup_latitude,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'RatecodeID'), 0) > 0 THEN fields[coalesce(list_position(header, 'RatecodeID'), 0)] END) END) END AS rate_code_id,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'store_and_fwd_flag'), 0) > 0 THEN fields[coalesce(list_position(header, 'store_and_fwd_flag'), 0)] END) END) END AS store_and_fwd_flag,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_longitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_longitude'), 0)] END) END) END AS dropoff_longitude,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'dropoff_latitude'), 0) > 0 THEN fields[coalesce(list_position(header, 'dropoff_latitude'), 0)] END) END) END AS dropoff_latitude,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'payment_type'), 0) > 0 THEN fields[coalesce(list_position(header, 'payment_type'), 0)] END) END) END AS payment_type,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'fare_amount'), 0)] END) END) END AS fare_amount,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'extra'), 0) > 0 THEN fields[coalesce(list_position(header, 'extra'), 0)] END) END) END AS extra,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'mta_tax'), 0) > 0 THEN fields[coalesce(list_position(header, 'mta_tax'), 0)] END) END) END AS mta_tax,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tip_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tip_amount'), 0)] END) END) END AS tip_amount,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'tolls_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'tolls_amount'), 0)] END) END) END AS tolls_amount,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'improvement_surcharge'), 0) > 0 THEN fields[coalesce(list_position(header, 'improvement_surcharge'), 0)] END) END) END AS improvement_surcharge,
  CASE WHEN (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END) END) = '' OR (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END) END) IN ('NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE (CASE WHEN regexp_full_match((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), '".*"') THEN replace(substring((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END), 2, length((CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END)) - 2), '""', '"') ELSE (CASE WHEN coalesce(list_position(header, 'total_amount'), 0) > 0 THEN fields[coalesce(list_position(header, 'total_amount'), 0)] END) END) END AS total_amount
FROM r
