"""Quote processing: raw text parsing, the live snapshot, history and price bars."""
