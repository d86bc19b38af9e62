SELECT * FROM raw_parsed
