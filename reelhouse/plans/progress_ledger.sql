-- Current state per (step, id) of the fetch ledger.
SELECT step, id,
       max_by(status, (recorded_at, status)) AS status,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
       CAST(count(DISTINCT recorded_at) AS BIGINT) AS attempts
FROM fetch_ledger GROUP BY step, id
