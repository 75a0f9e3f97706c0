-- Months whose mean rating is a star or more away from the product's mean of all earlier months.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), m AS (
  SELECT asin, strftime(make_timestamp(unixReviewTime * 1000000), '%Y-%m') AS month, rating FROM r
  WHERE asin IS NOT NULL AND rating IS NOT NULL AND unixReviewTime IS NOT NULL), t AS (
  SELECT asin, month, count(*) AS ratings, sum(rating) AS s FROM m GROUP BY ALL), e AS (
  SELECT t.asin, t.month, t.ratings, t.s, (SELECT count(*) FROM m WHERE m.asin = t.asin AND m.month < t.month) AS n0,
         (SELECT sum(rating) FROM m WHERE m.asin = t.asin AND m.month < t.month) AS s0 FROM t), c AS (
  SELECT asin, month, ratings, CASE WHEN ratings > 0 THEN CAST(sign(s) * ((abs(s) * 200 + ratings) // (2 * ratings)) AS DOUBLE) / 100 END AS month_mean,
         CASE WHEN n0 > 0 THEN CAST(sign(s0) * ((abs(s0) * 200 + n0) // (2 * n0)) AS DOUBLE) / 100 END AS earlier_mean FROM e WHERE n0 > 0)
SELECT *, CAST(CAST(month_mean AS DECIMAL(14,2)) - CAST(earlier_mean AS DECIMAL(14,2)) AS DOUBLE) AS change FROM c
WHERE abs(CAST(month_mean AS DECIMAL(14,2)) - CAST(earlier_mean AS DECIMAL(14,2))) >= 1
