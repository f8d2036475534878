"""Structured Streaming jobs that incrementally update stored tables.

Each job returns a configured `DataStreamWriter`; set a trigger and start it. Restarting with the same checkpoint
folder resumes from the saved progress, and replaying a micro-batch after a failure is idempotent.
Clinical data can arrive years late, so no job uses a watermark and late rows are never dropped.
"""
