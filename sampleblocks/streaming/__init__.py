"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a target directory, which holds both its output and its checkpoint. By
default it processes the available data and returns its output; a restart resumes from the checkpoint. With
``poll_seconds`` it keeps running. Both modes guarantee exactly-once results across restarts.
"""
