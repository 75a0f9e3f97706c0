WITH links AS (SELECT DISTINCT asin, reviewerID FROM reviews WHERE asin <> '' AND reviewerID <> ''),
sizes AS (SELECT asin, count(*) AS n FROM links GROUP BY asin),
pairs AS (SELECT a.asin, b.asin AS similar_asin, count(*) AS shared FROM links a JOIN links b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin
          GROUP BY 1, 2 HAVING count(*) >= 2),
rated AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity FROM pairs p JOIN sizes x ON x.asin = p.asin JOIN sizes y ON y.asin = similar_asin)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, similar_asin) AS INTEGER) AS rank, similar_asin, shared, similarity
FROM rated QUALIFY rank <= 10
