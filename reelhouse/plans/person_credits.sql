-- Per person across the four credit tables: distinct movies, shows, cast and crew
-- credit ids, sorted movie crew departments, and the latest non-NULL name.
WITH items AS (
  SELECT person_id, name, updated_at, 'movie' AS kind, CAST(movie_id AS VARCHAR) AS item FROM movie_cast
  UNION ALL SELECT person_id, name, updated_at, 'cast_credit', credit_id FROM movie_cast
  UNION ALL SELECT person_id, name, updated_at, 'movie', CAST(movie_id AS VARCHAR) FROM movie_crew
  UNION ALL SELECT person_id, name, updated_at, 'crew_credit', credit_id FROM movie_crew
  UNION ALL SELECT person_id, name, updated_at, 'department', department FROM movie_crew
  UNION ALL SELECT person_id, name, updated_at, 'show', CAST(tv_id AS VARCHAR) FROM tv_show_cast
  UNION ALL SELECT person_id, name, updated_at, 'cast_credit', credit_id FROM tv_show_cast
  UNION ALL SELECT person_id, name, updated_at, 'show', CAST(tv_id AS VARCHAR) FROM tv_show_crew
  UNION ALL SELECT person_id, name, updated_at, 'crew_credit', credit_id FROM tv_show_crew),
kept AS (SELECT * FROM items WHERE person_id IS NOT NULL AND item IS NOT NULL),
latest AS (
  SELECT person_id, name,
         row_number() OVER (PARTITION BY person_id
                            ORDER BY (name IS NOT NULL) DESC, updated_at DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM kept),
counts AS (
  SELECT person_id,
         CAST(count(DISTINCT item) FILTER (WHERE kind = 'movie') AS BIGINT) AS movies,
         CAST(count(DISTINCT item) FILTER (WHERE kind = 'show') AS BIGINT) AS shows,
         CAST(count(DISTINCT item) FILTER (WHERE kind = 'cast_credit') AS BIGINT) AS cast_credits,
         CAST(count(DISTINCT item) FILTER (WHERE kind = 'crew_credit') AS BIGINT) AS crew_credits,
         list_sort(coalesce(list(DISTINCT item) FILTER (WHERE kind = 'department'), [])) AS departments
  FROM kept GROUP BY person_id)
SELECT c.person_id, l.name, c.movies, c.shows, c.cast_credits, c.crew_credits, c.departments
FROM counts c JOIN latest l ON c.person_id = l.person_id AND l.rn = 1
