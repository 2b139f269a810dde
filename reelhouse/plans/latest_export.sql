-- Per export type, the newest export dated within the three days up to 2027-01-01.
WITH f AS (
  SELECT DISTINCT file_name,
         regexp_extract(file_name, '^(movie_ids|tv_series_ids)_(\d{2})_(\d{2})_(\d{4})\.json\.gz$', 1) AS export_type,
         try_strptime(regexp_extract(file_name, '^(movie_ids|tv_series_ids)_(\d{2}_\d{2}_\d{4})\.json\.gz$', 2),
                      '%m_%d_%Y')::DATE AS export_date
  FROM export_lines)
SELECT export_type, max_by(file_name, export_date) AS file_name, max(export_date) AS export_date
FROM f WHERE export_type <> '' AND export_date BETWEEN DATE '2026-12-30' AND DATE '2027-01-01'
GROUP BY export_type
