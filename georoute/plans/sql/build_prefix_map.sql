-- The prefix map: every located block's network with the labels of its countries' mirrors.
WITH sites AS (
  SELECT DISTINCT iso3 FROM country_codes
  WHERE iso2 IN ('DE', 'SE', 'CZ', 'AU', 'HK', 'FR', 'US', 'GB', 'NL') AND iso3 <> ''
),
pairs AS (
  SELECT d.iso_o, d.iso_d, d.dist
  FROM country_distances d
  WHERE d.iso_o IS NOT NULL AND d.iso_o <> '' AND d.iso_d IN (SELECT iso3 FROM sites)
    AND (d.iso_o NOT IN (SELECT iso3 FROM sites) OR d.iso_o = d.iso_d)
),
ranked AS (
  SELECT iso_o, iso_d, row_number() OVER (
    PARTITION BY iso_o ORDER BY dist ASC NULLS LAST, iso_d ASC) AS rn
  FROM pairs
),
labels AS (
  SELECT DISTINCT iso3 AS backend_iso3,
    CASE iso2 WHEN 'GB' THEN 'UK' WHEN 'NL' THEN 'EU' ELSE iso2 END AS backend
  FROM country_codes WHERE iso2 IS NOT NULL
),
assigned AS (
  SELECT r.iso_o AS iso3, l.backend
  FROM ranked r JOIN labels l ON l.backend_iso3 = r.iso_d WHERE r.rn = 1
),
blocks AS (
  SELECT network, geoname_id FROM ipv4_blocks
  UNION ALL SELECT network, geoname_id FROM ipv6_blocks
)
SELECT DISTINCT b.network, a.backend
FROM blocks b
JOIN geo_locations g ON g.geoname_id = b.geoname_id
JOIN country_codes c ON c.iso2 = g.country_iso_code
JOIN assigned a ON a.iso3 = c.iso3
