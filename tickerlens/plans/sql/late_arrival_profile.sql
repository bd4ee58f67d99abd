-- Per year of trading day: records, records more than two whole days late, share, longest delay.
WITH d AS (
  SELECT CAST(year(date) AS INTEGER) AS year,
         CAST(floor((epoch(received_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400) / 86400) AS BIGINT) AS delay_days
  FROM quotes
)
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE delay_days > 2) AS n_late,
       count(*) FILTER (WHERE delay_days > 2) / count(*) AS late_share, max(delay_days) AS max_delay_days
FROM d GROUP BY year
