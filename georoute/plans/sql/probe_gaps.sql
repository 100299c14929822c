-- Stretches of more than 1800 seconds between consecutive distinct check times of a server.
WITH times AS (
  SELECT DISTINCT server, checked_at
  FROM (SELECT DISTINCT probe_id, server, checked_at, ret, body FROM timestamp_probes)
),
paired AS (
  SELECT server, checked_at,
    lead(checked_at) OVER (PARTITION BY server ORDER BY checked_at ASC NULLS FIRST) AS next_at
  FROM times
)
SELECT server, checked_at AS gap_start, next_at AS gap_end, next_at - checked_at AS seconds
FROM paired
WHERE next_at - checked_at > 1800
