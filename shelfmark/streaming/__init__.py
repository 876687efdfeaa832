"""Structured Streaming jobs: land records, keep snapshots current, count arrivals.

Every job takes a streaming DataFrame (any source: landed files, a message
bus) plus a sink folder and a checkpoint folder, and returns the started
``StreamingQuery``. Progress lives in the checkpoint, so a stopped job resumes
where it left off; sinks are written so that replaying a micro-batch after a
failure changes nothing.
"""
