"""Structured Streaming jobs: continuous CSV loads, running totals, change feeds.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently: a batch counts once a marker file names its folder,
and a replayed batch that is stored already is skipped. A job stopped at any point and restarted from its
checkpoint therefore applies every input exactly once.
"""
