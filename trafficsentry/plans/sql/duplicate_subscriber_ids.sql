SELECT IdOnPSX, count(DISTINCT IdClient) AS clients, count(*) AS rows FROM subscribers
WHERE IdOnPSX IS NOT NULL GROUP BY IdOnPSX HAVING count(DISTINCT IdClient) > 1
