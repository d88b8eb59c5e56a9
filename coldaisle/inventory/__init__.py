"""The current-state inventory: upserts of uploaded rows, maintenance and export."""
