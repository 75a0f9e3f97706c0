"""Readers: Parquet review tables and landing JSON lines under declared schemas."""
