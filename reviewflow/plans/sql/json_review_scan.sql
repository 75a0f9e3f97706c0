-- Typed review rows of the landing lines that are one JSON object.
WITH j AS (SELECT batch_file, line_no, CAST(line AS JSON) AS j FROM review_lines WHERE coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false))
SELECT batch_file, line_no, j->>'asin' AS asin, j->>'reviewerID' AS reviewerID, j->>'reviewerName' AS reviewerName,
       j->>'overall' AS overall, j->>'reviewText' AS reviewText, j->>'summary' AS summary,
       CAST(j->>'unixReviewTime' AS BIGINT) AS unixReviewTime, j->>'reviewTime' AS reviewTime,
       CAST(j->>'verified' AS BOOLEAN) AS verified, j->>'vote' AS vote,
       CASE WHEN json_type(j->'style') = 'OBJECT' THEN struct_pack(size := j->'style'->>'Size:', color := j->'style'->>'Color:', format := j->'style'->>'Format:') END AS style,
       CAST(j->'image' AS VARCHAR[]) AS image
FROM j
