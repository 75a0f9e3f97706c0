-- Each distinct review text stripped to ASCII word characters and white space.
SELECT DISTINCT reviewText, regexp_replace(reviewText, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g') AS text_clean FROM reviews
