"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a Spark session and a data folder, processes any new files and returns its table.
When rerun with the same ``out_dir``, it resumes from its checkpoint, whether the previous run
completed or was interrupted. Files arrive in ``feed_dir``, which defaults to the data folder, and
are read in micro-batches of up to ``batch_bytes``.

Page views can arrive months late and must still count, so no job sets a watermark. Page view jobs
keep no state beyond their stored tables, and each micro-batch reads only the affected months.
Member states and points use stateful aggregations backed by RocksDB. In both cases, a micro-batch
writes only the changed rows.
"""
