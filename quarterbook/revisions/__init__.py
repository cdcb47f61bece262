"""Handling of republished files and duplicate rows."""
