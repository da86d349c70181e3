"""End-to-end jobs for a scheduler to run: load, refresh, compaction and delivery."""
