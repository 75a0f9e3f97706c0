-- Reviewers with at least five ratings, all equal.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT reviewerID, count(rating) AS ratings, min(rating) AS rating FROM r
WHERE coalesce(reviewerID, '') <> '' GROUP BY reviewerID
HAVING count(rating) >= 5 AND min(rating) = max(rating)
