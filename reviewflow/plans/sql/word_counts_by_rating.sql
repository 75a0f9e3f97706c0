-- Occurrences of each lower-cased word per valid rating.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews), w AS (SELECT rating, unnest(regexp_split_to_array(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[^A-Za-z0-9_]+')) AS word FROM r WHERE rating BETWEEN 1 AND 5)
SELECT rating, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2
