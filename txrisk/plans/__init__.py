"""Job orchestration: the end-to-end platform pipeline and the job catalog used by the CLI."""
