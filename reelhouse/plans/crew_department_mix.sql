-- Per movie and crew department: distinct crew credits (NULL keys equal), the movie's
-- distinct crew credits and the department's share.
WITH credits AS (SELECT DISTINCT movie_id, department, credit_id, person_id FROM movie_crew WHERE movie_id IS NOT NULL),
per AS (SELECT movie_id, department, CAST(count(*) AS BIGINT) AS crew_credits FROM credits GROUP BY ALL)
SELECT movie_id, department, crew_credits,
       CAST(sum(crew_credits) OVER (PARTITION BY movie_id) AS BIGINT) AS movie_crew_credits,
       crew_credits / sum(crew_credits) OVER (PARTITION BY movie_id) AS share
FROM per
