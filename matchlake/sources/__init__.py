"""Readers and writers: input formats, stored tables, the audit log and the catalog."""
