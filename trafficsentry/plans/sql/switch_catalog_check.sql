SELECT CAST(Id AS INTEGER) AS Id, PSX,
  CASE WHEN PSX IS NULL OR trim(PSX) = '' THEN 'null_code'
       WHEN count(*) OVER (PARTITION BY PSX) > 1 THEN 'duplicate_code'
       WHEN Delimiter IS NULL OR length(Delimiter) <> 1 THEN 'bad_delimiter'
       WHEN DateFormat IS NULL OR NOT regexp_matches(replace(DateFormat, '%%', ''), '%[dmYyHMS]')
            OR regexp_matches(replace(DateFormat, '%%', ''), '%([^dmYyHMS]|$)') THEN 'bad_format' END AS problem,
  problem IS NULL AS valid
FROM psx_attrs
