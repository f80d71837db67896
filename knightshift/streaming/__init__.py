"""streaming of knightshift."""
