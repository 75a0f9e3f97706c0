-- Rounded mean rating of verified and unverified purchases per product, and the gap.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), g AS (
  SELECT asin,
    CASE WHEN count(rating) FILTER (WHERE verified) > 0 THEN CAST(sign(sum(rating) FILTER (WHERE verified)) * ((abs(sum(rating) FILTER (WHERE verified)) * 200 + count(rating) FILTER (WHERE verified)) // (2 * count(rating) FILTER (WHERE verified))) AS DOUBLE) / 100 END AS mean_verified,
    CASE WHEN count(rating) FILTER (WHERE NOT verified) > 0 THEN CAST(sign(sum(rating) FILTER (WHERE NOT verified)) * ((abs(sum(rating) FILTER (WHERE NOT verified)) * 200 + count(rating) FILTER (WHERE NOT verified)) // (2 * count(rating) FILTER (WHERE NOT verified))) AS DOUBLE) / 100 END AS mean_unverified
  FROM r WHERE asin IS NOT NULL GROUP BY asin)
SELECT asin, mean_verified, mean_unverified, mean_verified - mean_unverified AS gap FROM g
WHERE mean_verified IS NOT NULL AND mean_unverified IS NOT NULL
