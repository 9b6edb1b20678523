"""Readers and writers: tables, dated snapshots, exports and file streams."""
