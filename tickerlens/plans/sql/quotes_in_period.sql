-- Raw price records of 2008-2018, repeats and nulls kept.
SELECT * FROM quotes WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
