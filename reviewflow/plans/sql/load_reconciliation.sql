-- Per landing file: lines, unparsable lines, parsed, accepted and rejected.
WITH l AS (SELECT batch_file, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok, CAST(CASE WHEN json_valid(line) THEN line END AS JSON) AS j FROM review_lines),
p AS (SELECT batch_file, ok,
        CASE WHEN ok THEN (CASE WHEN regexp_full_match(j->>'overall', '[ \t\n\x0B\f\r]*[+-]?[0-9]+([.][0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(regexp_extract(j->>'overall', '[+-]?[0-9]+', 0) AS INTEGER) END) END AS rating,
        CASE WHEN ok THEN j->>'reviewerID' END AS rid,
        CASE WHEN ok THEN regexp_replace((j->>'reviewText'), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') END AS txt FROM l),
v AS (SELECT *, coalesce(ok AND rating BETWEEN 1 AND 5 AND coalesce(rid, '') <> '' AND coalesce(txt, '') <> '', false) AS good FROM p)
SELECT batch_file, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS malformed, count(*) FILTER (WHERE ok) AS parsed,
       count(*) FILTER (WHERE good) AS accepted, count(*) FILTER (WHERE ok AND NOT good) AS rejected
FROM v GROUP BY batch_file
