-- Catalog products that no review names.
SELECT asin, title, category FROM products p WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.asin = p.asin)
