"""Streaming jobs. Each ``start_*`` function takes its input and a target warehouse.

With a trigger interval, a job runs until stopped and starts a micro-batch at that interval. Without
one, it processes the available data and exits. In both cases it resumes from its checkpoint in the
warehouse, and its output is independent of batch boundaries and restarts.

Files can be out of order relative to the arrival time of their rows, as happens within a single
ingestion batch. The jobs therefore do not set watermarks, which would drop rows. Each job
aggregates a micro-batch with the batch operators, which stay parallel when the data is skewed
towards one market, and merges the result into the affected partitions. Any other state is passed to
the next batch in a small table.
"""
