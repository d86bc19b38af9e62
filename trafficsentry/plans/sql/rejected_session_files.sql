SELECT file_name, psx_code, count(*) AS bad_lines, CAST(min(line_no) AS INTEGER) AS first_bad_line
FROM raw_lines WHERE line_no > 1 AND len(fields) > len(header) GROUP BY file_name, psx_code
