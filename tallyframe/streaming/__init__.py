"""Structured Streaming jobs: word counts, follower counts and summary, the
matrix product and daily new followers, kept current as input files land.

Every job writes through :class:`tallyframe.streaming.commits.CommitLog`:
a micro-batch's output becomes visible only when its commit record is
written, and a batch that Spark replays after a failure finds its record and
writes nothing, so each input line counts exactly once across restarts.
"""
