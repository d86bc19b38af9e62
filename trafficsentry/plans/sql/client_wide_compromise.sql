WITH owned AS (SELECT DISTINCT IdSubscriber, UID FROM links WHERE IdSubscriber IS NOT NULL AND UID IS NOT NULL)
SELECT o.UID, CAST(f.hour AS DATE) AS day, (SELECT count(*) FROM owned a WHERE a.UID = o.UID) AS linked,
       count(DISTINCT f.IdSubscriber) AS flagged_subscribers, count(*) AS flagged_groups, sum(f.Traffic) AS flagged_traffic
FROM flagged f JOIN owned o USING (IdSubscriber) WHERE f.Hacked
GROUP BY 1, 2 HAVING count(DISTINCT f.IdSubscriber) > 1
