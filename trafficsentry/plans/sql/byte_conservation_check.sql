SELECT psx_code, count(*) AS lines, sum(Traffic) AS traffic_in,
  count(*) FILTER (WHERE IdSession IS NOT NULL AND IdSubscriber IS NOT NULL AND TurnOn IS NOT NULL AND IdPSX IS NOT NULL) AS lines_kept,
  sum(CASE WHEN IdSession IS NOT NULL AND IdSubscriber IS NOT NULL AND TurnOn IS NOT NULL AND IdPSX IS NOT NULL THEN Traffic ELSE 0 END) AS traffic_kept,
  sum(CASE WHEN IdSession IS NOT NULL AND IdSubscriber IS NOT NULL AND TurnOn IS NOT NULL AND IdPSX IS NOT NULL THEN 0 ELSE Traffic END) AS traffic_dropped
FROM clean2 GROUP BY psx_code
