-- Categories per reviewer and the share of reviews in the largest one.
WITH c AS (SELECT reviewerID, category, count(*) AS n FROM reviews WHERE reviewerID <> '' GROUP BY ALL), t AS (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY n DESC, category) AS place FROM c)
SELECT reviewerID, CAST(sum(n) AS BIGINT) AS reviews, count(*) AS categories,
       max(category) FILTER (WHERE place = 1) AS top_category, max(n) / sum(n) AS top_share
FROM t GROUP BY reviewerID
