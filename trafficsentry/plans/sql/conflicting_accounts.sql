SELECT Id, count(*) AS rows, count(DISTINCT IdPlan) AS plans, bool_or(IdPlan IS NULL) AS has_null_plan
FROM accounts GROUP BY Id HAVING count(*) > 1
