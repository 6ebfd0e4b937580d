"""Readers and writers: declared-schema table scans, result-file and error-log
parsing, and partitioned sinks."""
