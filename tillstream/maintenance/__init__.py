"""Table maintenance jobs: refresh, compaction and retention."""
