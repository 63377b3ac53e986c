SELECT column_name, spelling, count(*) AS line_count,
       first(spelling) OVER (
           PARTITION BY column_name, lower(nfc_normalize(trim(spelling, E' \t\r\n')))
           ORDER BY count(*) DESC, spelling
       ) AS usual_spelling
FROM (SELECT country, product_category FROM purchase_lines)
UNPIVOT (spelling FOR column_name IN (country, product_category))
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
