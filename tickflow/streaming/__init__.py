"""Structured Streaming jobs. Each resumes from its checkpoint and is safe to replay."""
