"""Readers and writers of topics and stored tables."""
