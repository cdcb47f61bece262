"""Codes and descriptions: name standardization, dimension tables, history and entity resolution."""
