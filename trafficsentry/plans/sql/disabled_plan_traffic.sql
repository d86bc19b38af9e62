WITH lk AS (
  SELECT DISTINCT s.IdOnPSX AS IdSubscriber, s.IdClient AS UID, CAST(a.IdPlan AS INTEGER) AS IdPlan
  FROM subscribers s JOIN accounts a ON s.IdClient = a.Id JOIN plans p ON a.IdPlan = p.Id
  WHERE p.Enabled = false AND s.IdOnPSX IS NOT NULL),
per AS (SELECT IdSubscriber, count(*) AS g, sum(Traffic) AS t FROM hourly GROUP BY 1)
SELECT UID, IdPlan, count(*) AS subscribers, coalesce(sum(g), 0) AS groups, coalesce(sum(t), 0) AS traffic
FROM lk LEFT JOIN per USING (IdSubscriber) GROUP BY UID, IdPlan
