SELECT IdSubscriber, min(TurnOn) AS first_turnon, arg_min(IdPSX, (TurnOn, IdPSX)) AS first_psx, max(TurnOn) AS last_turnon,
       count(DISTINCT CAST(hour AS DATE)) AS active_days
FROM hourly GROUP BY 1
