"""Readers: Parquet click tables, raw click lines, text folders, CSV tables, message topics."""
