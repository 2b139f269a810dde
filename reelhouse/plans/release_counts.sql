-- All movies, and movies released on or after 2026-12-31.
SELECT CAST(count(*) AS BIGINT) AS total_movies,
       CAST(count(*) FILTER (WHERE release_date >= DATE '2026-12-31') AS BIGINT) AS released_since_yesterday
FROM movies
