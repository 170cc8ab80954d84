"""Output sinks: indexes, case tables, warehouse, data lake, outboxes and cache. All writes are idempotent."""
