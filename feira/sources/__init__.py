"""Read the shop's source tables and write job outputs."""
