SELECT * FROM (
  SELECT IdSession, count(*) AS lines, count(DISTINCT file_name) AS files, count(DISTINCT date_trunc('hour', TurnOn)) AS hours,
         count(DISTINCT IdSubscriber) AS subscribers, count(DISTINCT IdPSX) AS switches
  FROM clean2 WHERE IdSession IS NOT NULL GROUP BY IdSession)
WHERE files > 1 OR hours > 1 OR subscribers > 1 OR switches > 1
