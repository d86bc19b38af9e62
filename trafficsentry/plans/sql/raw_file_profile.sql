SELECT file_name, psx_code, any_value(header) AS header,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND len(fields) < len(header)) AS short_lines,
       count(*) FILTER (WHERE line_no > 1 AND len(fields) > len(header)) AS long_lines,
       count(*) FILTER (WHERE line_no > 1 AND len(fields) > len(header)) > 0 AS rejected,
       coalesce(any_value(header) <> ['IdSession', 'IdSubscriber', 'StartSession', 'UpTx', 'DownTx'], true) AS reordered
FROM raw_lines GROUP BY file_name, psx_code
