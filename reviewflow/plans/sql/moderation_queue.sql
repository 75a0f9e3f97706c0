-- Reviewers with equal ratings, copied texts or partners, and how much of each.
WITH u AS (WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT reviewerID, count(rating) AS ratings, min(rating) AS rating FROM r
WHERE coalesce(reviewerID, '') <> '' GROUP BY reviewerID
HAVING count(rating) >= 5 AND min(rating) = max(rating)),
c AS (WITH k AS (SELECT regexp_replace(regexp_replace(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS text_key, reviewerID
           FROM reviews WHERE coalesce(reviewerID, '') <> '')
SELECT text_key, count(DISTINCT reviewerID) AS reviewers, count(*) AS rows FROM k WHERE length(text_key) >= 20
GROUP BY text_key HAVING count(DISTINCT reviewerID) >= 2),
p AS (WITH links AS (SELECT DISTINCT asin, reviewerID, unixReviewTime AS t FROM reviews WHERE asin <> '' AND reviewerID <> '' AND unixReviewTime IS NOT NULL)
SELECT a.reviewerID AS reviewer_a, b.reviewerID AS reviewer_b, count(DISTINCT a.asin) AS products
FROM links a JOIN links b ON a.asin = b.asin AND a.reviewerID < b.reviewerID AND abs(a.t - b.t) <= 2592000
GROUP BY ALL HAVING count(DISTINCT a.asin) >= 2),
copied AS (SELECT reviewerID, count(DISTINCT regexp_replace(regexp_replace(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g')) AS n FROM reviews WHERE regexp_replace(regexp_replace(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') IN (SELECT text_key FROM c) GROUP BY 1),
partners AS (SELECT r, count(*) AS n FROM (SELECT reviewer_a AS r FROM p UNION ALL SELECT reviewer_b FROM p) GROUP BY 1)
SELECT v.reviewerID, CAST((any_value(u.ratings) IS NOT NULL)::INT + (any_value(copied.n) IS NOT NULL)::INT + (any_value(partners.n) IS NOT NULL)::INT AS INTEGER) AS signs,
       coalesce(any_value(u.ratings), 0) AS uniform_ratings, coalesce(any_value(copied.n), 0) AS copied_texts, coalesce(any_value(partners.n), 0) AS partners, count(*) AS reviews
FROM reviews v LEFT JOIN u ON u.reviewerID = v.reviewerID LEFT JOIN copied ON copied.reviewerID = v.reviewerID LEFT JOIN partners ON r = v.reviewerID
WHERE v.reviewerID <> '' GROUP BY v.reviewerID HAVING signs > 0
