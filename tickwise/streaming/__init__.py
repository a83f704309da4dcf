"""Structured Streaming versions of the feed jobs.

Every job reads landed files as a stream (a folder of files, processed in
landing order), keeps its progress in a checkpoint folder, and writes with
idempotent steps, so a restart after a failure neither loses nor repeats
rows. ``trigger(availableNow=True)`` processes what has landed and stops,
which suits a scheduled run; pass ``continuous=True`` to keep running.
"""
