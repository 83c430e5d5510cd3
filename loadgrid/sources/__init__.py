"""Readers and writers: task-list tables, saved JSON responses, report sinks."""
