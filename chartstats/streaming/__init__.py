"""Structured Streaming jobs that update results incrementally as files land in the input tables.

Each job has a ``maintain_*`` function, which turns a streaming DataFrame into a configured writer
that can be started with any trigger, and a ``stream_*`` function, which processes all available
input and returns the result. When restarted with the same output directory, a job resumes from its
checkpoint without double-counting input.
"""
