SELECT IdSubscriber, hour, count(DISTINCT IdSession) AS sessions, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx, sum(Traffic) AS Traffic,
       sum(UpTx) / CASE WHEN sum(DownTx) = 0 THEN 1 ELSE sum(DownTx) END AS ratio
FROM hourly GROUP BY 1, 2
