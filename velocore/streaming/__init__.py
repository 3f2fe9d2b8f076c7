"""Structured Streaming jobs over the hourly trip feed.

The feed lands as headerless, unquoted CSV files (the sixteen trip fields) in
a watched folder.  ``read_feed_stream`` reads it with the fixed schema and takes
``feed_file`` and ``landed_at`` from each file's metadata (name and
modification time), so the stream carries the same eighteen columns as the
stored ``trip_feed`` table.  Every job writes to a table folder and keeps its
progress in a checkpoint, so it can stop and resume without losing or
repeating a delivery.
"""
