-- Freshness verdict of every distinct mirror probe (the origin's probes are left out).
WITH probes AS (
  SELECT DISTINCT probe_id, server, checked_at, ret, body FROM timestamp_probes
),
stamped AS (
  SELECT *,
    CASE WHEN regexp_matches(body, '^[ \t\n\r\f\v]*[0-9]{1,18}[ \t\n\r\f\v]*$')
      THEN CAST(regexp_extract(body, '[0-9]{1,18}') AS BIGINT) END AS stamp
  FROM probes
  WHERE server <> 'global'
),
judged AS (
  SELECT *,
    CASE WHEN ret <> 0 THEN 'unreachable'
         WHEN stamp IS NULL THEN 'invalid'
         WHEN stamp >= checked_at - 86400 THEN 'fresh'
         ELSE 'stale' END AS reason
  FROM stamped
)
SELECT probe_id, server, checked_at,
  CASE WHEN ret = 0 THEN stamp END AS mirror_ts,
  reason = 'fresh' AS healthy,
  reason
FROM judged
