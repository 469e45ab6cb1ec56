"""Structured Streaming forms of the load jobs.

Each job reads its source folder as a file stream and applies every
micro-batch with ``foreachBatch`` as an idempotent merge into a
period-partitioned Parquet table: the batch's rows are merged with the
stored rows of the periods they touch, one row per key survives, and only
those periods are replaced. Progress lives in the query's checkpoint
folder, so a stopped query resumes where it stopped, and a micro-batch
replayed after a failure merges to the same result.
"""
