"""Jobs: operators bound to the source tables in a folder, and multi-table pipelines."""
