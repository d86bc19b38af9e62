SELECT file_name, IdSession, IdSubscriber, StartSession, RawUpTx AS UpTx, RawDownTx AS DownTx,
       CASE WHEN IdSession IS NULL THEN 'no_session' WHEN IdSubscriber IS NULL THEN 'no_subscriber'
            WHEN IdPSX IS NULL THEN 'unknown_switch' ELSE 'bad_time' END AS reason
FROM clean2 WHERE IdSession IS NULL OR IdSubscriber IS NULL OR IdPSX IS NULL OR TurnOn IS NULL
