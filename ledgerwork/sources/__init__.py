"""Feed readers and CSV import and export."""
