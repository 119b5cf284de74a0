"""Streaming jobs that incrementally update tables from change feeds.

Each job reads its feeds from ``source`` and stores its tables and checkpoint in ``target``. By
default it processes the available data in about ``batches`` micro-batches and returns its table.
With ``poll_seconds`` it runs continuously. In both modes it can be stopped and restarted, and late
or duplicate changes do not affect the result.

A feed is either a folder that receives new files or a single file that is overwritten with a longer
version. The reference tables used to validate changes are read as of the start of the job.
"""
