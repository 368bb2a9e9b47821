"""Structured Streaming versions of the jobs, and incremental merges into stored tables.

Facts (ratings, measurements, delivered lines) arrive as append-only streams; catalogues are
static. Stateful aggregations keep their state in the query checkpoint, so a stopped query
resumes where it left off without losing or recounting rows. Results are published as
versioned snapshots under a table folder; nothing is ever overwritten in place.
"""
