"""Input readers (tables, archives, flat files, downloads) and output storage (tables, snapshots)."""
