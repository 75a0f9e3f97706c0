-- Counts of ratings 1 to 5, other values and NULL per product.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT asin, count(*) FILTER (WHERE rating = 1) AS n1, count(*) FILTER (WHERE rating = 2) AS n2,
       count(*) FILTER (WHERE rating = 3) AS n3, count(*) FILTER (WHERE rating = 4) AS n4,
       count(*) FILTER (WHERE rating = 5) AS n5,
       count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) AS n_other,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM r GROUP BY asin
