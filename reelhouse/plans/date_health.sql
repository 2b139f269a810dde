-- Invalid, invalid non-empty, empty and NULL release date texts.
WITH t AS (SELECT release_date, (release_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(release_date,
    '\s*\d{4}(-\d{1,2}-\d{1,2}|/\d{1,2}/\d{1,2}| \d{1,2} \d{1,2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?\s*')
  AND try_cast(concat_ws('-', regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 1),
                         lpad(regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 2), 2, '0'),
                         lpad(regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 3), 2, '0')) AS DATE) IS NOT NULL,
  false)) AS invalid FROM legacy_movies)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE invalid) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE invalid AND release_date <> '') AS BIGINT) AS invalid_non_empty,
       CAST(count(*) FILTER (WHERE release_date = '') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE release_date IS NULL) AS BIGINT) AS nulls
FROM t
