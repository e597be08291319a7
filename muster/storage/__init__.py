"""Output storage: scratch space, published tables, the list store and CSV exports."""
