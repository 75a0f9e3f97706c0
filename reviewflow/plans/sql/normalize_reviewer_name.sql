-- Each distinct reviewer name, lower-cased and stripped to ASCII word characters and white space.
SELECT DISTINCT reviewerName, regexp_replace(lower(reviewerName), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS name_clean FROM reviews
