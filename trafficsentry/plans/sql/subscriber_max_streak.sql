SELECT IdSubscriber, count(*) AS groups, count(*) FILTER (WHERE Hacked) AS flagged_groups, max(streak) AS max_streak, sum(Traffic) AS traffic
FROM scored_rows GROUP BY 1
