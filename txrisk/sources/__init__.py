"""Data ingestion: typed table readers, message decoding, change data capture (CDC) and database polling."""
