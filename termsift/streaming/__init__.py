"""Streaming jobs: the same counts, selections and table maintenance, kept up to
date while input files arrive.

Every job reads a folder of Parquet files as a stream and writes each
micro-batch through ``foreachBatch`` into a numbered snapshot store (or a
per-batch folder).  A micro-batch's output is staged to storage once before it
is merged, the merge reads only snapshots older than the batch, and a version
is rewritten when a batch is replayed.  Together with the stream's checkpoint
this makes every input row count exactly once across stops and restarts.
"""
