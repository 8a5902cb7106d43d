"""Structured Streaming jobs.

A job restarted with the same ``output`` folder resumes from its checkpoint without losing or
duplicating rows.
"""
