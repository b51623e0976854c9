"""Structured Streaming jobs that update tables incrementally.

Each `start_*` function returns its running queries. When restarted on the same directory, they resume from
their checkpoints without data loss or duplication. No watermarks are set, so late data is never dropped. Each
`stream_*` job runs one of them until all available input is processed, and returns the resulting table.
"""
