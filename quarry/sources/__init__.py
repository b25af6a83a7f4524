"""Readers and writers: landing tables, text, compressed text, Avro and log folders."""
