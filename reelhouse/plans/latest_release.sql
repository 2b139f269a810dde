-- Latest non-adult release up to 2027, ties to the greatest id.
SELECT title, id, origin_country[1] AS country_code
FROM movies WHERE adult = false AND year(release_date) <= 2027
ORDER BY release_date DESC, id DESC LIMIT 1
