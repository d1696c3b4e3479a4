"""Readers and writers: table loading, plain-text lines, edge lists, matrix cells
and key/value text output."""
