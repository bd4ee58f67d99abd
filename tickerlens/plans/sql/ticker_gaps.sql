-- Per ticker in the daily series: days, first and last day, longest gap and the day it starts from.
WITH daily AS (
  SELECT ticker, date
  FROM (
    SELECT ticker, date,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
), steps AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date FROM daily
), g AS (
  SELECT *, date_diff('day', prev_date, date) AS gap FROM steps
)
SELECT ticker, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       arg_max(prev_date, (gap, -CAST(prev_date - DATE '1970-01-01' AS BIGINT))) FILTER (WHERE gap IS NOT NULL) AS gap_from
FROM g GROUP BY ticker
