"""Card transactions: JSON array files, loaded raw and refined into a typed table."""
