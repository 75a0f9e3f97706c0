-- Every review row with rating cast, name normalised and text stripped.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT asin, reviewerID, regexp_replace(lower(reviewerName), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS reviewerName, rating AS overall, regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS reviewText, summary, unixReviewTime, reviewTime, verified, vote, style, image, category, ingested_at FROM r
