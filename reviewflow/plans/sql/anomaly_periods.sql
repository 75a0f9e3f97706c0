-- Both rules judged at the end of every day on which a product got rows; runs of flagged days become periods.
WITH r AS (SELECT asin, CAST(ingested_at AS DATE) AS day, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews),
days AS (SELECT DISTINCT asin, day FROM r),
m AS (SELECT d.asin, d.day, count(rating) AS n, sum(CAST(rating AS BIGINT)) AS s, sum(CAST(rating AS BIGINT) * rating) AS q
      FROM days d JOIN r ON r.asin IS NOT DISTINCT FROM d.asin AND r.day <= d.day GROUP BY ALL),
stats AS (SELECT asin, day, n, CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(s) * 200 + n) // (2 * n)) AS DOUBLE) / 100 END AS mean,
                 CASE WHEN n >= 2 THEN round(sqrt(CAST(n * q - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1))), 2) END AS sd FROM m),
f AS (SELECT 'mean' AS rule, asin, day, n, coalesce(abs(mean - CAST(1 AS DOUBLE)) < CAST(0.1 AS DOUBLE), false) AS hit FROM stats
      UNION ALL SELECT 'stddev', asin, day, n, coalesce(abs(sd - CAST(4 AS DOUBLE)) > CAST(0.4 AS DOUBLE), true) FROM stats)
SELECT rule, asin, day AS flagged_on,
       (SELECT min(day) FROM f g WHERE g.rule = f.rule AND g.asin IS NOT DISTINCT FROM f.asin AND g.day > f.day AND NOT g.hit) AS cleared_on, n AS ratings
FROM f QUALIFY hit AND NOT coalesce(lag(hit) OVER (PARTITION BY rule, asin ORDER BY day), false)
