-- Reviewed catalog products, joined reviews and mean rating per folded brand.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), j AS (SELECT upper(regexp_replace(p.brand, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS brand_key, p.asin, r.rating
          FROM r JOIN products p ON p.asin = r.asin)
SELECT brand_key, count(DISTINCT asin) AS products, count(*) AS reviews, CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS Average_ratings FROM j GROUP BY brand_key
