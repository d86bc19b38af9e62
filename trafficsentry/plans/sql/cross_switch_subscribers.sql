WITH per AS (SELECT IdSubscriber, IdPSX, count(*) AS g, sum(Traffic) AS t FROM hourly GROUP BY 1, 2)
SELECT IdSubscriber, count(*) AS switches, sum(g) AS groups, arg_max(IdPSX, (t, -IdPSX)) AS main_psx
FROM per GROUP BY IdSubscriber HAVING count(*) > 1
