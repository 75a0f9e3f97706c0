-- Reviewer ids seen under two or more distinct normalised names.
WITH n AS (SELECT DISTINCT reviewerID, regexp_replace(regexp_replace(lower(reviewerName), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name
           FROM reviews WHERE coalesce(reviewerID, '') <> '')
SELECT reviewerID, list_sort(list(name)) AS names, CAST(count(*) AS INTEGER) AS n_names FROM n
WHERE coalesce(name, '') <> '' GROUP BY reviewerID HAVING count(*) >= 2
