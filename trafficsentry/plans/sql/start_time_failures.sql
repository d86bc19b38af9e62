SELECT IdPSX, count(*) AS lines, count(*) FILTER (WHERE TurnOn IS NULL) AS failed,
       count(*) FILTER (WHERE TurnOn IS NULL) / count(*) AS failed_share
FROM clean2 WHERE IdPSX IS NOT NULL GROUP BY IdPSX
