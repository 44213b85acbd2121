-- The country dimension, unchanged.
SELECT * FROM country_ref
