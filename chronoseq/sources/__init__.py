"""Readers and writers: declared-schema table loads, delimited extracts and dataset bundles."""
