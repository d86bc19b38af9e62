SELECT file_name, psx_code, IdPSX, IdSession, IdSubscriber, StartSession, TurnOn, UpTx, DownTx, Traffic FROM clean2
