"""Incremental jobs on Structured Streaming.

Each job reads an input folder as a file stream (oldest files first), keeps exact running state in
Spark's state store or in stored tables, and records its progress in a checkpoint under the shared
checkpoint folder, so a restarted job neither loses nor double-counts input. Results are kept as a
change log written per micro-batch (one folder per batch id, rewritten on replay) and read back as
the latest row per key.
"""
