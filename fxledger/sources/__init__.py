"""Readers and writers: stored tables, landed quote files and the rate store."""
