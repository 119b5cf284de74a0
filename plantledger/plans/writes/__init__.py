"""Jobs that modify the stored tables: loads, merges, inserts and deletes."""
