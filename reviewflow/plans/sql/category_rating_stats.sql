-- Rows, distinct products, mean and deviation per category.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT category, count(*) AS reviews, count(DISTINCT asin) AS products, CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS Average_ratings, CASE WHEN count(rating) >= 2 THEN CAST(round(CAST(CAST(sqrt(greatest(CAST(count(rating) * sum(CAST(rating AS BIGINT) * rating) - sum(rating) * sum(rating) AS DOUBLE), 0) / (CAST(count(rating) AS DOUBLE) * (count(rating) - 1))) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS standard_dev
FROM r GROUP BY category
