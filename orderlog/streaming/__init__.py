"""Structured Streaming jobs. Each resumes from its checkpoint and applies a row exactly once."""
