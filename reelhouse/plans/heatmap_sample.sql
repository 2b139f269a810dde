-- Established non-adult movies inside the catalog-wide percentile bounds.
WITH b AS (
  SELECT
    (SELECT quantile_cont(budget, [0.01, 0.99]) FROM movies WHERE adult = false AND budget > 0) AS bu,
    (SELECT quantile_cont(revenue, [0.01, 0.99]) FROM movies WHERE adult = false AND revenue > 0) AS re,
    (SELECT quantile_cont(popularity, [0.01, 0.99]) FROM movies WHERE adult = false AND popularity > 0) AS po,
    (SELECT quantile_cont(vote_average, [0.01, 0.99]) FROM movies WHERE adult = false AND vote_average > 0) AS va,
    (SELECT quantile_cont(vote_count, [0.01, 0.99]) FROM movies WHERE adult = false AND vote_count > 0) AS vc
)
SELECT id, popularity, vote_average, budget, revenue FROM movies, b
WHERE adult = false AND budget > 0 AND revenue > 0 AND popularity > 0 AND vote_average > 0
  AND vote_count >= 100 AND year(release_date) <= 2027
  AND budget BETWEEN bu[1] AND bu[2] AND revenue BETWEEN re[1] AND re[2]
  AND popularity BETWEEN po[1] AND po[2] AND vote_average BETWEEN va[1] AND va[2]
  AND vote_count BETWEEN vc[1] AND vc[2]
