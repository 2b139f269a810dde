-- Movies without the ids whose latest detail lookup failed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, id, season_number
                               ORDER BY fetched_at DESC, (status = 200) DESC, payload DESC NULLS LAST) AS rn
  FROM api_responses)
SELECT id, title, release_date, inserted_at, updated_at FROM movies
WHERE id NOT IN (SELECT id FROM ranked WHERE rn = 1 AND endpoint = 'movie_details' AND status <> 200)
