-- Per ticker and calendar year: days, sums, endpoints and the year's ratio change.
WITH daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
),
ty AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
         sum(volume) AS sum_volume, sum(close) AS sum_close,
         min(date) AS first_date, arg_min(close, date) AS first_close,
         max(date) AS last_date, arg_max(close, date) AS last_close
  FROM daily GROUP BY ALL
), tyv AS (
  SELECT *, CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation FROM ty
)
SELECT ticker, year, n_days, sum_volume, sum_close, first_date, first_close,
       last_date, last_close, variation
FROM tyv
