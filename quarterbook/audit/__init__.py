"""Audit checks on individual postings."""
