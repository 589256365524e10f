"""Predefined jobs over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs that write take an ``output`` location (by default a new one in the shared checkpoint directory) and return the
written data. When rerun with the same ``output``, a streaming job resumes and a batch job overwrites its own results.
Training adds a run if its settings or data have changed, and otherwise returns the recorded run.
The ``*_SQL`` constants are equivalent DuckDB queries; the tests compare their results with those of the jobs.
"""

# Default as-of time for batch jobs: 2025-03-15 00:00 UTC. No job reads the system clock, so reruns are deterministic.
DEFAULT_AS_OF_MS = 1_741_996_800_000
