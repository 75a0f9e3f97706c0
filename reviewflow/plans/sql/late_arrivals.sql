-- Rows stored more than thirty days after the review day, per category.
SELECT category, count(*) AS rows,
       count(*) FILTER (WHERE unixReviewTime IS NOT NULL AND epoch_us(ingested_at) > (unixReviewTime + 2592000) * 1000000) AS late_rows,
       CAST(count(*) FILTER (WHERE unixReviewTime IS NOT NULL AND epoch_us(ingested_at) > (unixReviewTime + 2592000) * 1000000) AS DOUBLE) / count(*) AS late_share
FROM reviews GROUP BY category
