-- One-row profile of the raw price records.
WITH k AS (SELECT ticker, date, count(*) AS n FROM quotes GROUP BY ticker, date)
SELECT (SELECT count(*) FROM quotes) AS n_rows,
       (SELECT count(DISTINCT ticker) FROM quotes) AS n_tickers,
       (SELECT min(date) FROM quotes) AS min_date,
       (SELECT max(date) FROM quotes) AS max_date,
       (SELECT count(*) FILTER (WHERE close IS NULL) FROM quotes) AS null_close,
       (SELECT count(*) FILTER (WHERE volume IS NULL) FROM quotes) AS null_volume,
       (SELECT count(*) FILTER (WHERE open IS NULL) FROM quotes) AS null_open,
       (SELECT count(*) FROM k WHERE n > 1) AS repeated_keys,
       (SELECT count(*) FROM quotes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes)) AS exact_repeats
