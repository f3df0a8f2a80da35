"""Structured Streaming jobs, called like the batch jobs: ``job(spark, data_dir, work_dir)``.

Each call processes the files that have arrived since the last call with the same ``work_dir``,
then stops and returns the output table. Set ``every`` to a trigger interval such as
``"1 minute"`` to keep the job running.

No job uses a watermark, so late data is never dropped. The cost of a micro-batch still scales
with its own size: totals and latest values are appended as deltas and compacted periodically
(see ``running``), and deduplication scans only the stored one-minute ranges that the batch
touches.
"""
