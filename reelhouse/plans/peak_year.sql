-- Year with the most dated non-adult movies, ties to the earliest year.
SELECT CAST(year(release_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS count
FROM movies WHERE release_date IS NOT NULL AND adult = false
GROUP BY 1 ORDER BY count DESC, year LIMIT 1
