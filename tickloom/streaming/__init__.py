"""Incremental (Structured Streaming) versions of the jobs.

Every stream reads its input table as a file stream (new Parquet files are new
micro-batches), keeps its progress and state in a checkpoint under the shared
folder, and writes an exactly-once file sink or a ``foreachBatch`` sink that
is idempotent per batch id, so a restart from the checkpoint neither loses
nor repeats output.  ``run_to_end`` runs a query until its input is consumed
(``trigger(availableNow=True)``), the way a scheduled incremental job runs.
"""
