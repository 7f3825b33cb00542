"""Sinks: message topics, lake folders and relational tables."""
