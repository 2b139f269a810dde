-- Keys whose latest response gave no usable payload.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, id, season_number
                               ORDER BY fetched_at DESC, (status = 200) DESC, payload DESC NULLS LAST) AS rn
  FROM api_responses)
SELECT endpoint, id, season_number, status, attempts, fetched_at FROM ranked
WHERE rn = 1 AND (status <> 200 OR payload IS NULL)
