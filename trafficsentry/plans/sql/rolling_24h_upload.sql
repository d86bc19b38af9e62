WITH s AS (SELECT IdSubscriber, hour, sum(UpTx) AS UpTx, sum(DownTx) AS DownTx FROM hourly GROUP BY 1, 2)
SELECT IdSubscriber, hour, count(*) OVER w AS active_hours, sum(UpTx) OVER w AS up_24h, sum(DownTx) OVER w AS down_24h,
       sum(UpTx) OVER w / CASE WHEN sum(DownTx) OVER w = 0 THEN 1 ELSE sum(DownTx) OVER w END AS ratio_24h
FROM s WINDOW w AS (PARTITION BY IdSubscriber ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
