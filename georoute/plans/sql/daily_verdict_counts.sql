-- Verdicts per UTC day, server and reason.
WITH probes AS (
  SELECT DISTINCT probe_id, server, checked_at, ret, body FROM timestamp_probes
),
stamped AS (
  SELECT *,
    CASE WHEN regexp_matches(body, '^[ \t\n\r\f\v]*[0-9]{1,18}[ \t\n\r\f\v]*$')
      THEN CAST(regexp_extract(body, '[0-9]{1,18}') AS BIGINT) END AS stamp
  FROM probes
  WHERE server <> 'global'
)
SELECT CAST(to_timestamp(checked_at) AS DATE) AS day, server,
  CASE WHEN ret <> 0 THEN 'unreachable'
       WHEN stamp IS NULL THEN 'invalid'
       WHEN stamp >= checked_at - 86400 THEN 'fresh'
       ELSE 'stale' END AS reason,
  count(*) AS n
FROM stamped
GROUP BY ALL
