WITH s AS (SELECT * FROM scored_rows SEMI JOIN watch USING (IdSubscriber)),
per AS (SELECT IdSubscriber, hour, count(*) AS groups, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx, sum(Traffic) AS Traffic,
               bool_or(Hacked_long) AS anomaly FROM s GROUP BY 1, 2),
span AS (SELECT IdSubscriber, min(hour) AS lo, max(hour) AS hi FROM per GROUP BY 1),
grid AS (SELECT IdSubscriber, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT g.IdSubscriber, g.hour, coalesce(p.groups, 0) AS groups, coalesce(p.UpTx, 0) AS UpTx, coalesce(p.DownTx, 0) AS DownTx,
       coalesce(p.Traffic, 0) AS Traffic, coalesce(p.anomaly, false) AS anomaly
FROM grid g LEFT JOIN per p USING (IdSubscriber, hour)
