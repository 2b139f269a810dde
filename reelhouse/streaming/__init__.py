"""Structured Streaming versions of discovery and loading.

Landed rows are read as a file stream; every micro-batch is merged into state
tables with ``foreachBatch``.  Each batch writes its output once, under its batch
id, so a batch replayed after a failure adds nothing twice, and every merge is
order-independent (latest-by-key or min-by-key), so the result does not depend on
arrival order or batch sizes.  Progress lives in the stream's checkpoint folder
under the job's work folder: restarting the same job resumes where it stopped.
"""
