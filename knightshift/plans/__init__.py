"""plans of knightshift."""
