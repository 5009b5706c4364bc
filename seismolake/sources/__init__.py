"""Readers for the feed, the input tables and the files of each layer."""
