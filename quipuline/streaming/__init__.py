"""Structured Streaming jobs that incrementally update stored tables as files arrive in a data folder.

Each job processes the files that have arrived since its last run on the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and then returns its table. With ``every_seconds`` it instead runs
on that trigger interval until its query is stopped. No job uses a watermark, so late data is never
dropped. Use a separate output folder for each stream.
"""
