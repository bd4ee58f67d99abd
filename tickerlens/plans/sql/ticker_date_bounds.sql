-- Per ticker over the raw records: date range, distinct dates and rows.
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_dates, count(*) AS n_rows
FROM quotes GROUP BY ticker
