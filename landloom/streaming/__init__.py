"""Structured Streaming jobs. Each keeps its checkpoint in its output folder and resumes from it.

Without an ``interval``, a stream processes all available data and stops. With one, it keeps running
on a processing-time trigger.
"""
