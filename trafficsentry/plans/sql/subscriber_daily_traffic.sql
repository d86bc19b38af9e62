SELECT IdSubscriber, CAST(hour AS DATE) AS day, count(DISTINCT IdSession) AS sessions, count(*) AS groups,
       count(*) FILTER (WHERE Hacked) AS flagged_groups, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx, sum(Traffic) AS Traffic
FROM flagged GROUP BY 1, 2
