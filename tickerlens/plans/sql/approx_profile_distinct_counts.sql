-- Exact distinct tickers and (ticker, date) keys per year and overall (the estimates' target).
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT (ticker, date)) AS n_keys
FROM quotes GROUP BY ROLLUP (year(date))
