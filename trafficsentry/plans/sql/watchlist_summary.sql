WITH per AS (SELECT IdSubscriber, count(*) AS groups, count(*) FILTER (WHERE Hacked_long) AS flagged_groups,
                    max(streak) AS max_streak, sum(Traffic) AS traffic FROM scored_rows GROUP BY 1)
SELECT w.IdSubscriber, p.groups IS NOT NULL AS present, coalesce(p.groups, 0) AS groups,
       coalesce(p.flagged_groups, 0) AS flagged_groups, coalesce(p.max_streak, 0) AS max_streak, coalesce(p.traffic, 0) AS traffic
FROM watch w LEFT JOIN per p USING (IdSubscriber)
