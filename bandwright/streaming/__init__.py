"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one directory to keep them in sync, and resumes from there on
restart. Jobs return a DataStreamWriter and leave the choice of trigger to the caller.
"""
