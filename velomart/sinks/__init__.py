"""Writers: whole-table replace, daily appends, day replacement, CSV export and versioned tables."""
