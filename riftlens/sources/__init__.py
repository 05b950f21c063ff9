"""Readers and writers: stored documents, ladder pages, CSV reports and lists."""
