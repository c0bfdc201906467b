"""Structured Streaming jobs. Each monitors a folder and resumes from its checkpoint on restart."""
