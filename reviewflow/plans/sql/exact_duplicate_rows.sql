-- Distinct rows that occur at least twice, with their number of copies.
SELECT *, count(*) AS copies FROM reviews GROUP BY ALL HAVING count(*) >= 2
