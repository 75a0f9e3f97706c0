-- The three reviews with most helpful votes per product.
WITH t AS (SELECT DISTINCT asin, reviewerID, unixReviewTime, coalesce(TRY_CAST(replace(vote, ',', '') AS BIGINT), 0) AS votes FROM reviews),
k AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY votes DESC, reviewerID, unixReviewTime NULLS LAST) AS rank
      FROM t WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND votes >= 1)
SELECT asin, CAST(rank AS INTEGER) AS rank, reviewerID, unixReviewTime, votes FROM k WHERE rank <= 3
