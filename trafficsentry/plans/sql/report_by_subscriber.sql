SELECT IdSubscriber, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS flagged_groups, sum(Traffic) AS flagged_traffic,
       max(streak) AS max_streak
FROM scored_rows WHERE Hacked_long GROUP BY 1
