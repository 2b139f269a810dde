-- Movies without a title and shows without a name.
SELECT 'movie' AS entity, id FROM movies WHERE title IS NULL OR title = ''
UNION ALL
SELECT 'tv' AS entity, id FROM tv_shows WHERE name IS NULL OR name = ''
