-- Per credit table, catalog ids with no credit row.
SELECT 'movie_cast' AS credit_table, id FROM movies WHERE id NOT IN (SELECT movie_id FROM movie_cast WHERE movie_id IS NOT NULL)
UNION ALL
SELECT 'movie_crew' AS credit_table, id FROM movies WHERE id NOT IN (SELECT movie_id FROM movie_crew WHERE movie_id IS NOT NULL)
UNION ALL
SELECT 'tv_show_cast' AS credit_table, id FROM tv_shows WHERE id NOT IN (SELECT tv_id FROM tv_show_cast WHERE tv_id IS NOT NULL)
UNION ALL
SELECT 'tv_show_crew' AS credit_table, id FROM tv_shows WHERE id NOT IN (SELECT tv_id FROM tv_show_crew WHERE tv_id IS NOT NULL)
