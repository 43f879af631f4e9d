"""Structured Streaming maintenance of the staged log and both marts."""
