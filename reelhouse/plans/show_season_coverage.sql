-- Per show row: seasons declared, distinct seasons whose latest credit lookup
-- succeeded, declared seasons still missing, and whether all are held.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, id, season_number
                               ORDER BY fetched_at DESC NULLS LAST, (status = 200) DESC NULLS LAST,
                                        payload DESC NULLS LAST) AS rn
  FROM api_responses WHERE endpoint = 'season_credits'),
landed AS (SELECT s.id AS tv_id, count(DISTINCT r.season_number) AS seasons_landed
           FROM ranked r JOIN tv_shows s ON s.id = r.id
           WHERE rn = 1 AND r.status = 200 AND r.season_number >= 1
             AND (s.number_of_seasons IS NULL OR r.season_number <= s.number_of_seasons) GROUP BY s.id)
SELECT s.id AS tv_id, s.name, s.number_of_seasons,
       CAST(coalesce(l.seasons_landed, 0) AS BIGINT) AS seasons_landed,
       CASE WHEN s.number_of_seasons IS NOT NULL
            THEN greatest(s.number_of_seasons - coalesce(l.seasons_landed, 0), 0.0) END AS seasons_missing,
       coalesce(l.seasons_landed, 0) >= s.number_of_seasons AS complete
FROM tv_shows s LEFT JOIN landed l ON s.id = l.tv_id
