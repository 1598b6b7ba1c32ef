"""Structured Streaming forms of the daily jobs.

Every stream reads landed rows from a folder with ``readStream`` and handles
each micro-batch in ``foreachBatch`` with the same DataFrame operators as the
batch jobs. Progress lives in the stream's checkpoint, so a restart resumes
where it stopped. Whatever a batch writes is named by its batch id (or by the
data's own keys) and written with overwrite, so a batch that is processed
again after a failure rewrites the same files instead of adding rows.
"""
