"""Structured Streaming jobs that resolve reference labels as new files arrive.

Each job tracks its offsets in a checkpoint folder and processes micro-batches idempotently,
so it can be stopped at any time and restarted with the same arguments.
"""
