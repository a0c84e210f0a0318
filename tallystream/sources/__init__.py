"""Readers and writers: topic records, table folders, snapshot tables, SQL stores."""
