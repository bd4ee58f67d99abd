-- Companies with two or more listing rows, their tickers and distinct sectors.
SELECT name, count(*) AS n_tickers, list(ticker ORDER BY ticker) AS tickers,
       count(DISTINCT sector) AS n_sectors
FROM listings GROUP BY name HAVING count(*) >= 2
