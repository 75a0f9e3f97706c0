-- Cleaned rows that pass all three checks.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), c AS (SELECT asin, reviewerID, regexp_replace(lower(reviewerName), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS reviewerName, rating AS overall, regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS reviewText, summary, unixReviewTime, reviewTime, verified, vote, style, image, category, ingested_at FROM r), v AS (SELECT c.*, list_filter([CASE WHEN overall IS NULL OR overall < 1 OR overall > 5 THEN 'overall value out of range' END, CASE WHEN coalesce(reviewerID, '') = '' THEN 'review id is empty' END, CASE WHEN coalesce(reviewText, '') = '' THEN 'review text is empty' END], lambda x: x IS NOT NULL) AS errors FROM c)
SELECT * EXCLUDE (errors) FROM v WHERE len(errors) = 0
