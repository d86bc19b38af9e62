SELECT IdSubscriber, hour, IdSession, IdPSX, Traffic, UpTx, DownTx, Hacked_long FROM scored_rows SEMI JOIN watch USING (IdSubscriber)
