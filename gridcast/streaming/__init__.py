"""Structured Streaming entry points.

Each takes a session and `source`, the folder of the input tables, works through the files that
have arrived, and returns the stored result. Run again with the same `output`, it resumes where it
stopped. `files_per_batch` bounds the size of a micro-batch.

No row is ever too late here, so there are no watermarks and state is kept for good. On a cluster,
choose the RocksDB state store.
"""
