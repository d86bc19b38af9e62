SELECT IdPSX, date_trunc('hour', TurnOn) AS hour, count(*) AS lines, count(DISTINCT IdSession) AS sessions,
       count(DISTINCT IdSubscriber) AS subscribers, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx
FROM clean2 WHERE IdPSX IS NOT NULL AND TurnOn IS NOT NULL GROUP BY 1, 2
