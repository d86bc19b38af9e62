SELECT a.Id, CAST(a.IdPlan AS INTEGER) AS IdPlan, CASE WHEN a.IdPlan IS NULL THEN 'no_plan' ELSE 'unknown_plan' END AS problem
FROM accounts a WHERE a.IdPlan IS NULL OR a.IdPlan NOT IN (SELECT Id FROM plans WHERE Id IS NOT NULL)
