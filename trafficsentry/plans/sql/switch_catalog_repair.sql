WITH names AS (
  SELECT file_name FROM session_records UNION SELECT file_name FROM session_lines UNION SELECT file_name FROM listed_files),
codes AS (SELECT file_name, split_part(file_name, '_', 2) AS code FROM names WHERE starts_with(file_name, 'psx_')),
counts AS (
  SELECT file_name, count(*) AS n FROM (
    SELECT file_name FROM session_records UNION ALL SELECT file_name FROM session_lines WHERE line_no > 1) GROUP BY 1)
SELECT c.code AS psx_code,
       CASE WHEN (SELECT count(*) FROM psx_attrs p WHERE p.PSX = c.code) = 0 THEN 'missing' ELSE 'duplicate' END AS problem,
       coalesce((SELECT list(CAST(p.Id AS INTEGER) ORDER BY p.Id) FROM psx_attrs p WHERE p.PSX = c.code), []) AS catalog_ids,
       count(*) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM codes c LEFT JOIN counts USING (file_name)
WHERE c.code <> '' AND (SELECT count(*) FROM psx_attrs p WHERE p.PSX = c.code) <> 1
GROUP BY c.code
