"""Readers of raw inputs (tables, files, streams), record decoders and result writers."""
