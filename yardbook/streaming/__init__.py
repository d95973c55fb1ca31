"""Structured Streaming jobs that keep ledgers, attendance, results and the audit current.

Each job reads a table as a stream of new files, keeps its aggregate in the
state store (so a late row still counts and nothing expires), and writes each
micro-batch's changed keys to a folder named by batch id.  A replayed batch
overwrites its own folder, so replays change nothing; the checkpoint makes a
restart resume where it stopped.  The current value of a key is its row from
the highest batch id.
"""
