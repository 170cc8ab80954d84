"""Structured Streaming versions of the detectors and lookups. Every job resumes from its checkpoint directory."""
