SELECT file_name, IdSession, IdSubscriber, StartSession, UpTx, DownTx, count(*) AS copies
FROM session_records GROUP BY ALL HAVING count(*) > 1
