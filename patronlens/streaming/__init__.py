"""Jobs that incrementally update stored tables as order lines, corrections and uploads arrive."""
