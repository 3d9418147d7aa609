"""Incremental loads and change streams on Structured Streaming.

Each loader is a file stream with a checkpoint: a file is loaded exactly once
across restarts, and ``availableNow`` runs catch up on files that arrived
while nothing ran.
"""
