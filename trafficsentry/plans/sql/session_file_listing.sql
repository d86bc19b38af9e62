SELECT f.file_name, f.size_bytes, f.landed_at, t.psx_code, c.IdPSX,
       CASE WHEN c.PSX IS NULL THEN ',' ELSE c.Delimiter END AS Delimiter,
       CASE WHEN c.PSX IS NULL THEN '%d-%m-%Y %H:%M:%S' ELSE c.DateFormat END AS DateFormat,
       c.IdPSX IS NOT NULL AS known
FROM session_files f
CROSS JOIN LATERAL (SELECT CASE WHEN starts_with(f.file_name, 'psx_') THEN split_part(f.file_name, '_', 2) END AS psx_code) t
LEFT JOIN catalog c ON t.psx_code = c.PSX
WHERE (f.file_name LIKE '%.csv' OR f.file_name LIKE '%.txt') AND f.size_bytes > 0
  AND f.file_name NOT IN ('psxattrs.csv', 'subscribers.csv')
