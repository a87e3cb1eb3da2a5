"""Structured Streaming jobs.

Sources are file streams (Parquet files arriving in a folder); every job keeps
its progress in a checkpoint folder, so it can stop at any point and resume.
Sinks write each micro-batch through ``foreachBatch`` into a keyed table under
a batch id derived from the epoch: a micro-batch replayed after a failure
rewrites the same batch with the same content, which makes the output
exactly-once without a transactional sink.
"""
