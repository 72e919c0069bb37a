"""Readers for the entry and visit histories, the device feed and the raw export lines."""

from fieldtally.sources.entry_files import read_entries_csv
from fieldtally.sources.tables import load_entries, load_export_lines, load_feed, load_visits

__all__ = ["load_entries", "load_export_lines", "load_feed", "load_visits", "read_entries_csv"]
