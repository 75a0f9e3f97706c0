-- Words with the largest lead of their share among bad reviewers over that among good ones.
WITH r AS (SELECT asin, reviewerID, reviewText, CASE WHEN regexp_full_match(overall, '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(overall, '[+-]?[0-9]+', 0) AS INTEGER) END AS rating FROM reviews WHERE asin <> '' AND reviewerID <> '' AND reviewText IS NOT NULL),
j AS (SELECT *, rating < 3 AS bad FROM r WHERE rating IN (1, 2, 4, 5)),
w AS (SELECT asin, reviewerID, bad, unnest(regexp_split_to_array(lower(regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')), '[^A-Za-z0-9_]+')) AS word FROM j),
t AS (SELECT asin, count(DISTINCT reviewerID) FILTER (WHERE bad) AS nb, greatest(count(DISTINCT reviewerID) FILTER (WHERE NOT bad), 1) AS ng FROM j GROUP BY asin),
c AS (SELECT asin, word, count(DISTINCT reviewerID) FILTER (WHERE bad) AS b, count(DISTINCT reviewerID) FILTER (WHERE NOT bad) AS g FROM w WHERE word <> '' GROUP BY ALL)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY b * ng - g * nb DESC, word) AS INTEGER) AS rank, word, b AS bad_reviewers, b / nb AS bad_share, g / ng AS good_share
FROM c JOIN t USING (asin) WHERE b >= 2 AND b * ng > g * nb QUALIFY rank <= 10
