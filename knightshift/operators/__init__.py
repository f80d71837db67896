"""operators of knightshift."""
