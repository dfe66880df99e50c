"""Structured Streaming jobs.

Each call processes all data that has arrived since the previous call, then returns. Progress is
checkpointed in the warehouse, so a job resumes after a crash without data loss or duplicates.
"""
