-- Trips and share of trips per passenger count.
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM silver_trips GROUP BY 1 ORDER BY 1
