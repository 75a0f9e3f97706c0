-- Rows and lines that name each reviewer who is to be erased.
WITH orders AS (SELECT DISTINCT translate(regexp_replace(filter_value, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reviewer_id
                FROM update_requests WHERE filter_column = 'reviewerID'),
wanted AS (SELECT reviewer_id FROM orders WHERE regexp_full_match(reviewer_id, '[A-Z0-9]+')),
owned AS (SELECT translate(regexp_replace(reviewerID, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reviewer_id FROM reviews),
lines AS (SELECT line FROM review_lines UNION ALL SELECT line FROM quarantined_lines)
SELECT reviewer_id, (SELECT count(*) FROM owned o WHERE o.reviewer_id = w.reviewer_id) AS reviews_erased,
       (SELECT count(*) FROM lines WHERE regexp_matches(line, '(^|[^A-Za-z0-9])(?i:' || w.reviewer_id || ')([^A-Za-z0-9]|$)')) AS lines_erased
FROM wanted w
