"""Structured Streaming jobs that update tables incrementally as files arrive.

Files can arrive hours or weeks late and must never be dropped, which rules out watermarks. Stream
state is therefore stored in tables partitioned by day, where a completed day needs no processing
until late data arrives for it. Each stream converges to the same rows as its batch counterpart,
regardless of file order, micro-batch boundaries or restarts.

Only :mod:`timepoint.streaming.trip_state`, which is for ordered sources, uses Spark's state store.
"""
