WITH line_days AS (
  SELECT k.*, CAST(f.landed_at AS DATE) AS landed_day FROM kept k JOIN session_files f USING (file_name)),
run_days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS run_day FROM session_files),
states AS (
  SELECT r.run_day, l.IdSession, l.IdSubscriber, date_trunc('hour', l.TurnOn) AS hour, l.IdPSX,
         count(*) AS lines, sum(l.Traffic) AS Traffic, sum(l.UpTx) / coalesce(nullif(sum(l.DownTx), 0), 1) > CAST(0.924 AS DOUBLE) AS reported
  FROM run_days r JOIN line_days l ON l.landed_day <= r.run_day GROUP BY 1, 2, 3, 4, 5),
steps AS (
  SELECT *, coalesce(lag(reported) OVER w, false) AS before, lag(Traffic) OVER w AS earlier, lag(lines) OVER w AS earlier_lines
  FROM states WHERE IdSubscriber IN (SELECT IdSubscriber FROM directory)
  WINDOW w AS (PARTITION BY IdSession, IdSubscriber, hour, IdPSX ORDER BY run_day))
SELECT run_day, IdSession, IdSubscriber, hour, IdPSX,
       CASE WHEN reported AND before THEN 'updated' WHEN reported THEN 'new' ELSE 'withdrawn' END AS change,
       CASE WHEN before THEN earlier END AS old_traffic, CASE WHEN reported THEN Traffic END AS new_traffic
FROM steps WHERE reported <> before OR (reported AND before AND lines > earlier_lines)
