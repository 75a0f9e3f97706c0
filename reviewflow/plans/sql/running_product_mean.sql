-- Cumulative review count and exact mean rating per product up to each review day.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), d AS (SELECT asin, unixReviewTime, count(*) AS c, count(rating) AS n, sum(rating) AS s FROM r
          WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY 1, 2),
w AS (SELECT asin, unixReviewTime, sum(c) OVER (PARTITION BY asin ORDER BY unixReviewTime) AS reviews_to_date,
             sum(n) OVER (PARTITION BY asin ORDER BY unixReviewTime) AS n, sum(s) OVER (PARTITION BY asin ORDER BY unixReviewTime) AS s FROM d)
SELECT asin, unixReviewTime, reviews_to_date, CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS mean_to_date FROM w
