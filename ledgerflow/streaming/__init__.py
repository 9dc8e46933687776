"""Structured Streaming jobs; see :mod:`ledgerflow.streaming.jobs`."""
