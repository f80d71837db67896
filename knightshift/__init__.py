"""knightshift: chess game archive analytics on Spark.

Turns raw PGN export records into a typed games table and runs reports over
it (openings by rating band, outcomes by game length, landing squares per
piece, player and opening statistics, streams). Every operator is a
DataFrame -> DataFrame or Column -> Column function, so each report is one
Catalyst plan.
"""

__all__ = ["schemas", "functions", "operators", "sources", "plans", "streaming"]
