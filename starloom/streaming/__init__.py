"""Structured Streaming jobs that update tables incrementally as Parquet files arrive.

Late data is always accepted, so there is no watermark to expire state. State is therefore kept in stored tables,
which can grow with the data, rather than in executor memory. These tables are append-only and their files are
sorted by key, so a micro-batch reads only the Parquet pages for its keys and writes only its own rows.

Each write is committed with its batch number, and the stream's checkpoint is stored alongside the tables.
Rerunning a job with the same ``output_dir`` resumes from the checkpoint with exactly-once semantics.
If the tables exist but their checkpoint is missing, the job fails before changing anything.
"""
