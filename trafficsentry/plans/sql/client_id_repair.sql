WITH lost AS (SELECT DISTINCT IdClient FROM subscribers WHERE IdClient IS NOT NULL AND IdClient NOT IN (SELECT Id FROM accounts)),
near AS (
  SELECT IdClient, k.Id, levenshtein(lower(trim(IdClient, ' ')), lower(trim(k.Id, ' '))) AS distance
  FROM lost, (SELECT DISTINCT Id FROM accounts) k),
best AS (SELECT IdClient, min(distance) AS distance FROM near WHERE distance <= 1 GROUP BY 1),
unresolved AS (
  SELECT f.IdSubscriber FROM flagged f WHERE f.Hacked AND f.IdSubscriber NOT IN (
    SELECT l.IdSubscriber FROM links l JOIN acc a USING (UID) WHERE l.IdSubscriber IS NOT NULL AND a.IdPlan IS NOT NULL))
SELECT l.IdClient, CAST(b.distance AS INTEGER) AS distance, count(n.Id) AS candidates,
       CASE WHEN count(n.Id) = 1 THEN min(n.Id) END AS likely_id,
       (SELECT count(*) FROM unresolved u WHERE u.IdSubscriber IN (SELECT IdOnPSX FROM subscribers s WHERE s.IdClient = l.IdClient)) AS lost_groups
FROM lost l LEFT JOIN best b USING (IdClient) LEFT JOIN near n ON n.IdClient = l.IdClient AND n.distance = b.distance
GROUP BY l.IdClient, b.distance
