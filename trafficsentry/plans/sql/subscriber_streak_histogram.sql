WITH numbered AS (
  SELECT *, count(*) FILTER (WHERE streak = 1) OVER (PARTITION BY IdSubscriber ORDER BY hour, IdSession, IdPSX) AS run
  FROM scored_rows),
runs AS (
  SELECT arg_min(IdPSX, streak) AS IdPSX, CAST(min(hour) AS DATE) AS day, count(*) AS length
  FROM numbered WHERE streak > 0 GROUP BY IdSubscriber, run)
SELECT IdPSX, day, length, count(*) AS streaks FROM runs GROUP BY ALL
