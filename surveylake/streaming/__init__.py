"""Structured Streaming jobs: the run-log monitor and the landing watcher."""
