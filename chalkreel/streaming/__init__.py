"""Streaming jobs that incrementally update tables as input files arrive.

Data may arrive days late and is never dropped for lateness, so there is no watermark. State is kept in warehouse
tables rather than a state store, and each micro-batch commits all its tables atomically. Merges are idempotent:
batch boundaries, arrival order, redelivery and replay after a crash do not affect the result.

Each job takes ``(spark, data_dir)`` like a batch job, processes the available files, and returns its output table.
Rerun it with the same ``output_dir`` to process only new files, or set the trigger interval ``every`` (for example
``"1 minute"``) to keep it running. ``files_per_batch`` limits the size of a micro-batch.
"""
