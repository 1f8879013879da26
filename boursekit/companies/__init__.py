"""Company data: the cleaned company list, its versioned history and symbol lineage."""
