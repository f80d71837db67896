"""functions of knightshift."""
