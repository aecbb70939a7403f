"""Jobs that process full CSV exports of the source database."""
