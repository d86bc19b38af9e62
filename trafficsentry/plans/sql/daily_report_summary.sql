SELECT CAST(hour AS DATE) AS day, count(*) AS groups, count(*) FILTER (WHERE Hacked) AS flagged_groups,
       count(DISTINCT IdSubscriber) FILTER (WHERE Hacked) AS flagged_subscribers,
       coalesce(sum(Traffic) FILTER (WHERE Hacked), 0) AS flagged_traffic
FROM flagged GROUP BY 1
