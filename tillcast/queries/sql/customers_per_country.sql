SELECT country, count(*) AS customers,
       (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS position
FROM customer_countries
WHERE country IS NOT NULL
GROUP BY country
