-- Freshness of each refreshed table from the audit log.
SELECT table_name, CAST(count(DISTINCT last_run) AS BIGINT) AS runs, min(last_run) AS first_run,
       max(last_run) AS last_run, CAST(count(DISTINCT CAST(last_run AS DATE)) AS BIGINT) AS days_with_run
FROM last_updates GROUP BY table_name
