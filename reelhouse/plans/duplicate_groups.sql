-- Per credit table, credit keys held by two or more rows.
SELECT 'movie_cast' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM movie_cast GROUP BY movie_id, person_id, credit_id)
UNION ALL
SELECT 'movie_crew' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM movie_crew GROUP BY movie_id, person_id, credit_id)
UNION ALL
SELECT 'tv_show_cast' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM tv_show_cast GROUP BY tv_id, person_id, credit_id)
UNION ALL
SELECT 'tv_show_crew' AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows
FROM (SELECT count(*) AS n FROM tv_show_crew GROUP BY tv_id, person_id, credit_id)
