"""Structured Streaming jobs over landing folders of Parquet files.

Each job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: files already processed are never read again
and files that arrived meanwhile are processed once.
"""
