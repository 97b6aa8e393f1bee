"""Structured Streaming jobs that process files as they land in their input directories.

Each job writes its tables under `output_dir` and its streaming checkpoint under `progress_dir`. When restarted
with the same directories, it resumes where it stopped and processes each row exactly once.

Retailers can send corrections for any past week, so no watermark could safely finalize one. To avoid an
unbounded state store alongside the output, the jobs use the output tables as their state. Each job has a
matching `..._table` function that opens its table for other readers, even while the stream is running.
"""
