-- input: landing_records
SELECT * FROM report
