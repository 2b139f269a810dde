-- Twenty legacy movies, smallest ids first, whose release date text is invalid.
SELECT id, title, release_date FROM legacy_movies
WHERE release_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(release_date,
    '\s*\d{4}(-\d{1,2}-\d{1,2}|/\d{1,2}/\d{1,2}| \d{1,2} \d{1,2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?\s*')
  AND try_cast(concat_ws('-', regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 1),
                         lpad(regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 2), 2, '0'),
                         lpad(regexp_extract(release_date, '(\d{4})[-/ ](\d{1,2})[-/ ](\d{1,2})', 3), 2, '0')) AS DATE) IS NOT NULL,
  false)
ORDER BY id LIMIT 20
