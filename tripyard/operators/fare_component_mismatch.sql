-- Per pickup year, month and vendor: trips whose total is not the sum of its six parts.
WITH t AS (
  SELECT pickup_datetime, vendor_id,
    CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(38,12)) AS fare,
    CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS DECIMAL(38,12)) AS extra,
    CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS DECIMAL(38,12)) AS tax,
    CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS DECIMAL(38,12)) AS tip,
    CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS DECIMAL(38,12)) AS tolls,
    CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS DECIMAL(38,12)) AS surcharge,
    CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(38,12)) AS total
  FROM silver_trips WHERE pickup_datetime IS NOT NULL
), c AS (
  SELECT *,
    total IS NOT NULL AND fare IS NOT NULL AND extra IS NOT NULL AND tax IS NOT NULL
      AND tip IS NOT NULL AND tolls IS NOT NULL AND surcharge IS NOT NULL AS checked,
    total - (fare + extra + tax + tip + tolls + surcharge) AS gap
  FROM t
), m AS (
  SELECT *, coalesce(checked AND abs(gap) > 0.005, false) AS mismatched FROM c
)
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pick_year, CAST(month(pickup_datetime) AS INTEGER) AS pick_month,
       vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE checked) AS checked_trips,
       count(*) FILTER (WHERE mismatched) AS mismatched_trips,
       CASE WHEN count(*) FILTER (WHERE checked) > 0
            THEN (count(*) FILTER (WHERE mismatched)) / (count(*) FILTER (WHERE checked)) END AS mismatch_share,
       coalesce(CAST(sum(gap) FILTER (WHERE mismatched) AS DOUBLE), 0.0) AS total_gap
FROM m GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
