-- Normalised texts of at least 20 characters posted by two or more reviewers.
WITH k AS (SELECT regexp_replace(regexp_replace(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS text_key, reviewerID
           FROM reviews WHERE coalesce(reviewerID, '') <> '')
SELECT text_key, count(DISTINCT reviewerID) AS reviewers, count(*) AS rows FROM k WHERE length(text_key) >= 20
GROUP BY text_key HAVING count(DISTINCT reviewerID) >= 2
