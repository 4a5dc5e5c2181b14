"""Structured Streaming jobs that keep published tables up to date.

Each job takes input streams and an output folder and returns a ``DataStreamWriter``: add a trigger and start it. The
folder holds the tables and the checkpoint, so restarting the same job on that folder resumes where it stopped.
"""
