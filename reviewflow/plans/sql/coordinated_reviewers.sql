WITH links AS (SELECT DISTINCT asin, reviewerID, unixReviewTime AS t FROM reviews WHERE asin <> '' AND reviewerID <> '' AND unixReviewTime IS NOT NULL)
SELECT a.reviewerID AS reviewer_a, b.reviewerID AS reviewer_b, count(DISTINCT a.asin) AS products
FROM links a JOIN links b ON a.asin = b.asin AND a.reviewerID < b.reviewerID AND abs(a.t - b.t) <= 2592000
GROUP BY ALL HAVING count(DISTINCT a.asin) >= 2
