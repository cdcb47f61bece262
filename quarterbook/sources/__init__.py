"""Readers for the publisher's catalog and portal, folders of CSV files, and archived tables."""
