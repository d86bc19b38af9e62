SELECT IdSubscriber, count(*) AS lines, sum(Traffic) AS traffic, min(TurnOn) AS first_start FROM clean2
WHERE IdSubscriber IS NOT NULL AND IdSubscriber NOT IN (SELECT IdOnPSX FROM subscribers WHERE IdOnPSX IS NOT NULL)
GROUP BY IdSubscriber
