-- Reviewers with three or more reviews on one UTC day, with distinct products.
SELECT reviewerID, CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS reviews, count(DISTINCT asin) AS products
FROM reviews
WHERE coalesce(reviewerID, '') <> '' AND unixReviewTime IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
