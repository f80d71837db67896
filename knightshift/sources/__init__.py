"""sources of knightshift."""
