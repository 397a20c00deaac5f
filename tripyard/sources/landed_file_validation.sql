-- Per landed file: scope, missing and extra header columns, and data line count.
WITH f AS (
  SELECT path, list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')) AS lines
  FROM landed_files
), h AS (
  SELECT path, lines,
         list_filter(list_transform(string_split(lines[1], ','), lambda x: trim(x)), lambda x: x <> '') AS header,
         ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'pickup_longitude', 'pickup_latitude', 'RatecodeID', 'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount'] AS expected
  FROM f
), c AS (
  SELECT path,
         list_sort(list_filter(expected, lambda x: NOT list_contains(header, x))) AS missing_columns,
         list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(expected, x)))) AS extra_columns,
         CAST(len(list_filter(lines[2:], lambda x: x <> '')) AS BIGINT) AS data_lines
  FROM h
)
SELECT path,
       CASE WHEN NOT regexp_full_match(path, 'incoming/[^/]+/[^/]+\.csv') THEN 'skipped'
            WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       missing_columns, extra_columns, data_lines
FROM c
