"""Structured Streaming jobs: the grading manifest kept current as deliveries arrive, and the
screening queue scored as it grows. Both keep their progress in a checkpoint folder and write
each micro-batch idempotently, so a restart from saved progress gives the same tables.
"""
