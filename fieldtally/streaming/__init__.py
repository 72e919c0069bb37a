"""Structured Streaming jobs over the device feed and the export files."""
