"""Readers and writers: input tables, raw CSV archives, Silver, fact and report sinks."""
