-- Per ticker, beta and correlation of monthly returns with the sector's other tickers, 2008-2018.
WITH daily AS (
  SELECT ticker, date, close, volume
  FROM (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date
                              ORDER BY received_at DESC, close DESC, volume DESC) AS rn
    FROM quotes
    WHERE close IS NOT NULL AND volume IS NOT NULL
  ) WHERE rn = 1
), closes AS (
  SELECT ticker, date_trunc('month', date) AS month, arg_max(close, date) AS close
  FROM daily WHERE close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31' GROUP BY ALL
), returns AS (
  SELECT c.ticker, l.sector, c.month, c.close / p.close - 1 AS change
  FROM closes c JOIN closes p ON p.ticker = c.ticker AND p.month + INTERVAL 1 MONTH = c.month
  JOIN listings l ON l.ticker = c.ticker WHERE l.sector <> 'N/A'
), paired AS (
  SELECT a.ticker, a.sector, a.month, a.change, avg(b.change) AS others
  FROM returns a JOIN returns b ON a.sector = b.sector AND a.month = b.month AND a.ticker <> b.ticker
  GROUP BY ALL
)
SELECT ticker, sector, count(*) AS n_months,
       covar_pop(change, others) / nullif(var_pop(others), 0) AS beta,
       CASE WHEN var_pop(others) > 0 AND var_pop(change) > 0 THEN corr(change, others) END AS correlation
FROM paired GROUP BY ticker, sector HAVING count(*) >= 12
