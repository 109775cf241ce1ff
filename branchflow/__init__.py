"""branchflow: Spark jobs for bank-branch transaction journals and message streams.

Batch reports (service durations, multi-dimensional totals, window analytics),
record decoding and encoding, restart-safe stream ingestion into tables and keyed
stores, stream joins and windowed counts, and table lineage read from event logs.
"""

__version__ = "0.1.0"
