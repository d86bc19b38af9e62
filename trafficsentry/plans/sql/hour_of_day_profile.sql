WITH s AS (SELECT IdSubscriber, hour, sum(UpTx) AS UpTx, sum(Traffic) AS Traffic FROM hourly GROUP BY 1, 2)
SELECT IdSubscriber, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS days, sum(Traffic) AS traffic, sum(UpTx) AS upload,
       sum(Traffic) / count(*) AS mean_traffic
FROM s GROUP BY 1, 2
