"""Triggered streams: each call processes the available data and stops; the next resumes from the checkpoint.

Arbitrarily late rows are accepted, so no watermark could ever evict entries from a state store. State
is kept in the target tables instead, where it can be queried and its schema can evolve.
"""
