WITH span AS (SELECT min(hour) AS lo, max(hour) AS hi FROM hourly),
grid AS (
  SELECT DISTINCT CAST(p.Id AS INTEGER) AS IdPSX, h.hour
  FROM psx_attrs p, (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span) h),
silent AS (
  SELECT g.*, g.hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY g.IdPSX ORDER BY g.hour) AS stretch
  FROM grid g WHERE NOT EXISTS (SELECT 1 FROM hourly a WHERE a.IdPSX = g.IdPSX AND a.hour = g.hour))
SELECT IdPSX, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS hours FROM silent GROUP BY IdPSX, stretch
