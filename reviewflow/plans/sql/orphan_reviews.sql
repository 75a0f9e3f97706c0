-- Reviewed products missing from the catalog.
SELECT asin, count(*) AS reviews FROM reviews WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products) GROUP BY asin
