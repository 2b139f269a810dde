-- The five most popular non-adult movies of each of the ten years before 2027.
SELECT title, country_code, year, rank, id FROM (
  SELECT title, origin_country[1] AS country_code,
         CAST(year(release_date) AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year(release_date)
                                 ORDER BY popularity DESC NULLS LAST, id) AS INTEGER) AS rank,
         id
  FROM movies
  WHERE adult = false AND id <> 1040159
    AND year(release_date) BETWEEN 2017 AND 2026
) WHERE rank <= 5
ORDER BY year DESC, rank
