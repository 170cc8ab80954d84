"""Data governance: quality, conformance, masking, retention, privacy requests and reconciliation."""
