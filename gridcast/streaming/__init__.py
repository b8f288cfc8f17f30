"""Structured Streaming jobs: feed odds snapshots and late-arriving play files, restartable."""
