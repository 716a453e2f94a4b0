"""Structured Streaming jobs over the flight message feed.

Every job reads the feed as a stream with a declared schema, types it with the
same expressions as the batch jobs, keeps running state in the state store
(no watermark: a message counts whenever it arrives), and writes results that
survive a restart from the same checkpoint and a replayed micro-batch.
"""
