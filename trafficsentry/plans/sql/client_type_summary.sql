SELECT Type, count(*) AS report_rows, count(DISTINCT Id) AS subscribers, count(DISTINCT UID) AS clients, sum(Traffic) AS traffic
FROM report GROUP BY Type
