WITH e AS (
  SELECT *, sum(CAST(streak = 1 AS INT)) OVER (PARTITION BY IdSubscriber ORDER BY hour, IdSession, IdPSX ROWS UNBOUNDED PRECEDING) AS ep
  FROM scored_rows)
SELECT IdSubscriber, arg_min(hour, streak) AS start_hour, arg_min(IdSession, streak) AS first_session, arg_min(IdPSX, streak) AS first_psx,
       max(hour) AS end_hour, count(*) AS length, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx
FROM e WHERE streak >= 1 GROUP BY IdSubscriber, ep
