SELECT file_name, any_value(psx_code) AS psx_code, count(*) AS lines, count(DISTINCT IdSubscriber) AS subscribers, sum(Traffic) AS Traffic
FROM clean2 WHERE IdPSX IS NULL GROUP BY file_name
