-- Per credit table, rows repeating another row's content apart from the timestamps.
SELECT 'movie_cast' AS table_name, CAST((SELECT count(*) FROM movie_cast) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM movie_cast)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM movie_cast) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM movie_cast)) AS BIGINT) AS excess
UNION ALL
SELECT 'movie_crew' AS table_name, CAST((SELECT count(*) FROM movie_crew) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM movie_crew)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM movie_crew) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM movie_crew)) AS BIGINT) AS excess
UNION ALL
SELECT 'tv_show_cast' AS table_name, CAST((SELECT count(*) FROM tv_show_cast) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM tv_show_cast)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM tv_show_cast) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM tv_show_cast)) AS BIGINT) AS excess
UNION ALL
SELECT 'tv_show_crew' AS table_name, CAST((SELECT count(*) FROM tv_show_crew) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM tv_show_crew)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM tv_show_crew) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (inserted_at, updated_at) FROM tv_show_crew)) AS BIGINT) AS excess
