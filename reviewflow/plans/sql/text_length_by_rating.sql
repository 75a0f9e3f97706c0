-- Rows, mean and maximum cleaned text length per valid rating.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT rating, count(*) AS reviews, avg(length(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'))) AS avg_chars, max(length(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'))) AS max_chars
FROM r WHERE rating BETWEEN 1 AND 5 AND reviewText IS NOT NULL GROUP BY rating
