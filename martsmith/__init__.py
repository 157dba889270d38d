"""Turn raw, append-only sales feeds into checked star schemas with Spark.

Subpackages: ``sources`` (reading, writing, versioned state), ``functions``
(column expressions), ``operators`` (generic DataFrame operators: latest
version, history, incremental loads, joins, rules, profiles), ``plans`` (the
sales mart and its jobs), ``streaming`` (Structured Streaming jobs) and
``datasets`` (example tables).
"""

__version__ = "0.1.0"
