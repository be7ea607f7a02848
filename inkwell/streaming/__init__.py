"""Structured Streaming jobs over a landing folder of e-book file versions.

Every job writes an update log: each micro-batch overwrites its own folder
``<output>/batch_id=<n>``, so a batch replayed after a failure replaces
itself, and the checkpoint location records progress and operator state.
A fold over the log (``read_*`` functions) gives the current result table.
"""
