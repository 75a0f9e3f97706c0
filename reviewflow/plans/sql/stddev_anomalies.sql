-- Products whose rounded deviation is NULL or more than 0.4 away from four.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), s AS (SELECT asin, CASE WHEN count(rating) >= 2 THEN CAST(round(CAST(CAST(sqrt(greatest(CAST(count(rating) * sum(CAST(rating AS BIGINT) * rating) - sum(rating) * sum(rating) AS DOUBLE), 0) / (CAST(count(rating) AS DOUBLE) * (count(rating) - 1))) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS standard_dev FROM r GROUP BY asin)
SELECT asin, standard_dev FROM s WHERE standard_dev IS NULL OR abs(standard_dev - CAST(4 AS DOUBLE)) > CAST(0.4 AS DOUBLE)
