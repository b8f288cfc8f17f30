"""Plans: standard runs over a folder of landing tables, and the end-to-end jobs."""
