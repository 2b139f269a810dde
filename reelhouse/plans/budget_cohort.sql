-- Non-adult 2015-2024 feature films with a real budget, popularity and votes.
SELECT id, title, budget, popularity, vote_average, vote_count FROM movies
WHERE adult = false AND budget > 10000 AND popularity > 0 AND vote_average > 0 AND runtime > 40
  AND release_date >= DATE '2015-01-01' AND release_date < DATE '2025-01-01'
