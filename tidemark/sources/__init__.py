"""Inputs and the raw log: table reading, appends, typed loading of text exports, generated logs."""
