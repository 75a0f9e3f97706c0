-- Share of each product's reviews with at least one image.
SELECT asin, count(*) AS reviews, count(*) FILTER (WHERE len(image) > 0) AS with_images,
       CAST(count(*) FILTER (WHERE len(image) > 0) AS DOUBLE) / count(*) AS share
FROM reviews GROUP BY asin
