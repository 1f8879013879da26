"""Data marts: dimensions, rankings, summaries and indicators for dashboards."""
