"""Structured Streaming forms of the standings and join-request jobs.

Both read form posts as a stream, ignore replayed ``seq`` values, keep their
progress in a checkpoint and publish one complete, immutable table version
per micro-batch, so a retried batch or a restart neither loses nor repeats
a post.
"""
