-- Rows, non-null texts and texts that convert to a date, for tv_shows.last_air_date.
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(last_air_date) AS BIGINT) AS had_text,
       CAST(count(*) FILTER (WHERE last_air_date IS NOT NULL AND NOT (last_air_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(last_air_date,
    '\s*\d{4}(-\d{1,2}-\d{1,2}|/\d{1,2}/\d{1,2}| \d{1,2} \d{1,2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?\s*')
  AND try_cast(concat_ws('-', regexp_extract(last_air_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 1),
                         lpad(regexp_extract(last_air_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 2), 2, '0'),
                         lpad(regexp_extract(last_air_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 3), 2, '0')) AS DATE) IS NOT NULL,
  false))) AS BIGINT) AS converted
FROM tv_shows
