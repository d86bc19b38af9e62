SELECT psx_code, count(*) AS lines,
  count(*) FILTER (WHERE RawUpTx IS NULL OR NOT regexp_full_match(trim(RawUpTx), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS up_junk,
  count(*) FILTER (WHERE RawDownTx IS NULL OR NOT regexp_full_match(trim(RawDownTx), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS down_junk,
  count(*) FILTER (WHERE DownTx = 0) AS down_zero,
  count(*) FILTER (WHERE UpTx < 0 OR DownTx < 0) AS negative
FROM clean2 GROUP BY psx_code
