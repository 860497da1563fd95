"""Structured Streaming jobs: ingest telemetry line files, label readings, score readings.

Every job reads files as they land in a folder and appends to a Parquet file
sink.  The sink's commit log and the query's checkpoint make the output
exactly-once: a stopped query restarted on the same checkpoint resumes after
the last committed batch, and a batch that was running when it stopped is
written again under the same batch id, never twice.
"""
