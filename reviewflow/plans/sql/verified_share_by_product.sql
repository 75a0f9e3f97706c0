-- Share of verified purchases per product, with the mean rating of both sides and their gap.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), g AS (
  SELECT asin, count(*) AS reviews, count(*) FILTER (WHERE verified) AS verified_reviews, count(verified) AS known,
         sum(rating) FILTER (WHERE verified) AS sv, count(rating) FILTER (WHERE verified) AS nv,
         sum(rating) FILTER (WHERE NOT verified) AS su, count(rating) FILTER (WHERE NOT verified) AS nu
  FROM r WHERE asin IS NOT NULL GROUP BY asin), m AS (
  SELECT asin, reviews, verified_reviews, CASE WHEN known > 0 THEN verified_reviews / known END AS verified_share,
         CASE WHEN nv > 0 THEN CAST(sign(sv) * ((abs(sv) * 200 + nv) // (2 * nv)) AS DOUBLE) / 100 END AS mean_verified,
         CASE WHEN nu > 0 THEN CAST(sign(su) * ((abs(su) * 200 + nu) // (2 * nu)) AS DOUBLE) / 100 END AS mean_unverified FROM g)
SELECT *, CAST(CAST(mean_verified AS DECIMAL(14,2)) - CAST(mean_unverified AS DECIMAL(14,2)) AS DOUBLE) AS gap FROM m
