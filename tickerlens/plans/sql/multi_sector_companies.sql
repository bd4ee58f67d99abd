-- Companies whose tickers sit in two or more distinct non-null sectors.
SELECT name, count(DISTINCT sector) AS n_sectors,
       list(DISTINCT sector ORDER BY sector) FILTER (WHERE sector IS NOT NULL) AS sectors
FROM listings GROUP BY name HAVING count(DISTINCT sector) >= 2
