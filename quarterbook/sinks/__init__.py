"""Writers for tables, landed files and exports. An interrupted write never loses stored data."""
