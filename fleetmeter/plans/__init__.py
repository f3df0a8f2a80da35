"""Batch jobs. Each is called as ``job(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that persist data also take a ``work_dir``; see ``sources.workspace.resolve_work_dir``.
"""
