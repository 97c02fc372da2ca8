"""Reference SQL (DuckDB dialect) for standard city names."""

STANDARD_CITY_NAMES_SQL = r"""
WITH places AS (
  SELECT customer_state AS state, customer_city AS city FROM customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
spellings AS (
  SELECT state, city, COUNT(*) AS occurrences, TRIM(REGEXP_REPLACE(city, '\s+', ' ', 'g')) AS tidy
  FROM places WHERE city IS NOT NULL GROUP BY state, city),
named AS (SELECT *, STRIP_ACCENTS(LOWER(tidy)) AS name FROM spellings),
counted AS (SELECT *, SUM(occurrences) OVER (PARTITION BY state, name, tidy) AS times FROM named)
SELECT state, city, occurrences,
       FIRST_VALUE(tidy) OVER (PARTITION BY state, name ORDER BY times DESC, ENCODE(tidy)) AS standard_city
FROM counted
"""
