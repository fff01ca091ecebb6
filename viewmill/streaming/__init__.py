"""Structured Streaming jobs that update tables incrementally as events and snapshots arrive.

No job uses a watermark. Duplicates and late views can arrive weeks later, and one device clock set
years ahead would make a watermark drop every subsequent row. Spark's state store therefore holds
only state bounded by the number of time periods. State that grows with event volume is kept in
Parquet tables in the job's shared folder, from which a batch reads only the affected dates.
"""
