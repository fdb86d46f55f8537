"""Analysis and maintenance jobs for the typed archive of chart entries."""
