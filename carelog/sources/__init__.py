"""Readers and writers: clinic tables, stores, document collections, workbooks."""
