"""Structured Streaming jobs over the live feeds.

Each job keeps its tables and checkpoint under a single ``store`` directory, and resumes from that checkpoint
when restarted with the same store. Results do not depend on message order or micro-batch boundaries.
"""
