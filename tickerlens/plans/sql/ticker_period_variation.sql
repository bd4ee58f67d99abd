-- Per ticker over 2008-2018, the unrounded change in ratio and diff forms.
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
ends AS (
  SELECT ticker, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
  FROM daily WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ticker
)
SELECT ticker, first_close, last_close,
       CASE WHEN first_close <> 0 THEN (last_close / first_close) * 100 - 100 END AS variation_ratio,
       CASE WHEN first_close <> 0 THEN ((last_close - first_close) / first_close) * 100 END AS variation_diff
FROM ends
