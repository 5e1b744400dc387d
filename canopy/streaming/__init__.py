"""Structured Streaming jobs.

Every stream reads a table folder as files arrive, checkpoints its progress and
state, and writes each micro-batch under ``batch_id=N`` with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to it.
"""
