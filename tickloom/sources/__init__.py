"""Readers that load files and tables as lines, ticks and bars."""
