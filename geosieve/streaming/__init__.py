"""Structured Streaming versions of the jobs that must stay current while data arrives."""
