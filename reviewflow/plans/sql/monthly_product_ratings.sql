-- Reviews, ratings and mean per product and UTC month of the review day.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT asin, strftime(make_timestamp(unixReviewTime * 1000000), '%Y-%m') AS month, count(*) AS reviews,
       count(rating) AS ratings, CASE WHEN count(rating) > 0 THEN CAST(sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))) AS DOUBLE) / 100 END AS Average_ratings
FROM r WHERE unixReviewTime IS NOT NULL GROUP BY 1, 2
