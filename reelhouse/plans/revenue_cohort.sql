-- The budget cohort with revenue above ten thousand.
SELECT id, title, revenue FROM movies
WHERE adult = false AND budget > 10000 AND popularity > 0 AND vote_average > 0 AND runtime > 40
  AND release_date >= DATE '2015-01-01' AND release_date < DATE '2025-01-01' AND revenue > 10000
