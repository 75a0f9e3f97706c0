-- Products whose rounded mean rating is within 0.1 of one star.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), s AS (SELECT asin, CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS Average_ratings FROM r GROUP BY asin)
SELECT asin, Average_ratings FROM s WHERE abs(Average_ratings - CAST(1 AS DOUBLE)) < CAST(0.1 AS DOUBLE)
