-- Per release year and genre of non-adult dated movies: movie rows, rows with votes,
-- and the mean vote average over those with votes.
WITH named AS (
  SELECT year(release_date) AS release_year, vote_average, vote_count,
         list_distinct(list_filter(
           list_concat(regexp_extract_all(genres, '[''"]name[''"]: ?(?:''([^'']*)''|"([^"]*)")', 1),
                       regexp_extract_all(genres, '[''"]name[''"]: ?(?:''([^'']*)''|"([^"]*)")', 2)),
           lambda x: x <> '')) AS names
  FROM movies
  WHERE adult = false AND release_date IS NOT NULL),
rows AS (SELECT release_year, unnest(names) AS genre, vote_average, vote_count FROM named)
SELECT CAST(release_year AS INTEGER) AS release_year, genre,
       CAST(count(*) AS BIGINT) AS movies,
       CAST(count(*) FILTER (WHERE vote_count > 0) AS BIGINT) AS voted_movies,
       avg(vote_average) FILTER (WHERE vote_count > 0) AS mean_vote_average
FROM rows
GROUP BY release_year, genre
