"""Readers and writers: stored tables, CSV and spreadsheet folders, sharded workbooks."""
