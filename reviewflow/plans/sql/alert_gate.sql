-- Number of findings per rule and whether both found something.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), s AS (SELECT asin, CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS m, CASE WHEN count(rating) >= 2 THEN CAST(round(CAST(CAST(sqrt(greatest(CAST(count(rating) * sum(CAST(rating AS BIGINT) * rating) - sum(rating) * sum(rating) AS DOUBLE), 0) / (CAST(count(rating) AS DOUBLE) * (count(rating) - 1))) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS sd FROM r GROUP BY asin),
c AS (SELECT count(*) FILTER (WHERE abs(m - CAST(1 AS DOUBLE)) < CAST(0.1 AS DOUBLE)) AS n_mean,
             count(*) FILTER (WHERE sd IS NULL OR abs(sd - CAST(4 AS DOUBLE)) > CAST(0.4 AS DOUBLE)) AS n_stddev FROM s)
SELECT n_mean, n_stddev, n_mean > 0 AND n_stddev > 0 AS fire FROM c
