"""I/O for input tables, image files, saved networks and output directories."""
