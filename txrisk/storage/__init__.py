"""Output tables and scratch storage on any file system supported by Spark."""
