-- The ten most-reviewed catalog products of each category.
WITH c AS (SELECT p.category, p.asin, (SELECT count(*) FROM reviews r WHERE r.asin = p.asin) AS reviews FROM products p),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY reviews DESC, asin) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, asin, reviews FROM k WHERE rank <= 10
