"""Structured Streaming jobs that incrementally update result tables as log files arrive.

Each job takes ``(spark, data_dir)`` and returns its stored results. All jobs accept three options:

``out_dir``
    Directory for the checkpoint and tables. Reusing it resumes from the previous run's checkpoint.
``files_per_batch``
    Maximum number of files per micro-batch, useful when processing a backlog.
``every``
    Trigger interval, such as ``"1 minute"``. If set, the job runs until stopped. Otherwise it
    processes all available data and returns.
"""
