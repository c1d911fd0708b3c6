"""Readers and writers. Paths can be any Hadoop-compatible URI."""
