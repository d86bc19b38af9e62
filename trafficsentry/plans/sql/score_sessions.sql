SELECT * FROM scored_rows
