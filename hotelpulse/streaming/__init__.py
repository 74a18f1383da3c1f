"""Structured Streaming jobs: ingest, replayable scans, late data and archive refresh.

Every job takes a checkpoint folder, so a stop and restart neither loses nor
repeats a micro-batch, and an output folder.  Writes inside ``foreachBatch``
go to a folder named by the batch id and overwrite it, so replaying a batch
after a failure rewrites the same files.
"""
