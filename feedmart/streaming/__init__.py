"""Streaming jobs that incrementally update tables as files arrive.

Late rows are never dropped, so there are no watermarks. Instead, each micro-batch reads and rewrites
only the state of the affected ids. Spark may replay the last batch after a restart, so writes are
idempotent: they either overwrite their previous output or are skipped by name.
"""
