-- First origin country of each movie resolved to a name.
SELECT m.id, m.origin_country[1] AS country_code,
       CASE WHEN m.origin_country[1] IS NULL OR m.origin_country[1] = '' THEN ''
            ELSE coalesce(c.name, m.origin_country[1]) END AS country_name
FROM movies m LEFT JOIN countries c ON c.code = m.origin_country[1]
