"""Readers and writers: declared-schema tables, event CSVs, JSON logs, the song catalog and sinks."""
