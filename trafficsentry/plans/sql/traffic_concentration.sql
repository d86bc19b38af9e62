WITH d AS (SELECT CAST(hour AS DATE) AS day, IdSubscriber, sum(Traffic) AS t FROM hourly GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY t DESC, IdSubscriber) AS rk, sum(t) OVER (PARTITION BY day) AS total FROM d)
SELECT day, count(*) AS subscribers, arg_min(IdSubscriber, rk) AS top_subscriber,
       CASE WHEN any_value(total) <> 0 THEN max(t) FILTER (WHERE rk = 1) / any_value(total) END AS top_share,
       CASE WHEN any_value(total) <> 0 THEN sum(t) FILTER (WHERE rk <= 10) / any_value(total) END AS top10_share
FROM r GROUP BY day
