-- Highest, lowest and number of ratings per product.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT asin, max(rating) AS max_rating, min(rating) AS min_rating, count(rating) AS counts FROM r GROUP BY asin
