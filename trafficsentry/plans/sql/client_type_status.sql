SELECT Id, in_individuals, in_companies,
       CASE WHEN in_individuals AND in_companies THEN 'both' WHEN in_individuals THEN 'P'
            WHEN in_companies THEN 'C' ELSE 'none' END AS status
FROM (
  SELECT Id, Id IN (SELECT Id FROM individuals WHERE Id IS NOT NULL) AS in_individuals,
         Id IN (SELECT UID FROM companies WHERE UID IS NOT NULL) AS in_companies
  FROM (SELECT DISTINCT Id FROM accounts))
