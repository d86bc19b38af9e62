"""Structured Streaming jobs over session lines as they land.

Lines arrive as files in a landing folder, each line carrying its file's
arrival time (landed_at). Every job reads the folder as a file stream with a
checkpoint, so a restarted run neither loses nor repeats a file, and writes its
outputs from foreachBatch into folders keyed by the batch id: a batch that is
run again after a failure overwrites its own output, which makes the outputs
exactly-once. Readers in this package turn those folders into current tables.
"""
