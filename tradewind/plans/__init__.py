"""Runnable jobs: each takes a session and the folder holding the source
tables, and returns the answer as a DataFrame (writing tables where the job
is a build step)."""
