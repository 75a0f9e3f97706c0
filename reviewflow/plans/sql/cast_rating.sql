-- Each distinct delivered rating with its integer rating (NULL when not a decimal numeral).
WITH r AS (SELECT *, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews)
SELECT DISTINCT overall, rating FROM r
