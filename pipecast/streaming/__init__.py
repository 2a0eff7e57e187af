"""Structured Streaming jobs: export ingestion with de-duplication, a keyed
history table with late and re-sent lines, the current stage per opportunity,
weekly stage entries with a lateness bound, and incremental cleaning.

All jobs read a folder that receives files, keep their progress and state in
a checkpoint folder, and write each micro-batch to its own folder of a
versioned result table. A replayed batch overwrites its own folder, so a
restart after a failure neither loses nor repeats rows; readers take the
latest version of every key.
"""
