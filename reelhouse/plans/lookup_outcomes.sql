-- Per endpoint and final status: keys, rows and attempts spent.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, id, season_number
                               ORDER BY fetched_at DESC, (status = 200) DESC, payload DESC NULLS LAST) AS rn
  FROM api_responses),
keys AS (SELECT endpoint, id, season_number, status FROM ranked WHERE rn = 1),
spent AS (SELECT endpoint, id, season_number, count(*) AS rows, sum(attempts) AS attempts
          FROM api_responses GROUP BY ALL)
SELECT k.endpoint, k.status, CAST(count(*) AS BIGINT) AS keys, CAST(sum(s.rows) AS BIGINT) AS rows,
       CAST(sum(s.attempts) AS BIGINT) AS attempts
FROM keys k JOIN spent s ON k.endpoint = s.endpoint AND k.id = s.id
  AND k.season_number IS NOT DISTINCT FROM s.season_number
GROUP BY k.endpoint, k.status
