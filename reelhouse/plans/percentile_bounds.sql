-- Interpolated 1st and 99th percentiles of five measures over positive non-adult values.
SELECT 'budget' AS measure, quantile_cont(budget, 0.01)::DOUBLE AS p01, quantile_cont(budget, 0.99)::DOUBLE AS p99
FROM movies WHERE adult = false AND budget > 0
UNION ALL
SELECT 'revenue', quantile_cont(revenue, 0.01)::DOUBLE, quantile_cont(revenue, 0.99)::DOUBLE
FROM movies WHERE adult = false AND revenue > 0
UNION ALL
SELECT 'popularity', quantile_cont(popularity, 0.01)::DOUBLE, quantile_cont(popularity, 0.99)::DOUBLE
FROM movies WHERE adult = false AND popularity > 0
UNION ALL
SELECT 'vote_average', quantile_cont(vote_average, 0.01)::DOUBLE, quantile_cont(vote_average, 0.99)::DOUBLE
FROM movies WHERE adult = false AND vote_average > 0
UNION ALL
SELECT 'vote_count', quantile_cont(vote_count, 0.01)::DOUBLE, quantile_cont(vote_count, 0.99)::DOUBLE
FROM movies WHERE adult = false AND vote_count > 0
