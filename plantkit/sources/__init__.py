"""Readers of the exported sheet, record, historian and history tables, and stage sinks."""
