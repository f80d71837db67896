"""Additive reports kept current batch by batch, without re-reading the whole games table.

When a batch lands, only its sites can change. For each, the newest record
among earlier batches (the old game) is compared with the newest including
this batch (the new game). A report then adds what the new games count and
takes back what the old ones did, so each saved version equals the report over
the whole table after that batch.

Versions are saved per batch id and count once Spark marks them written,
so a batch replayed after a restart finds its version or rebuilds it from
the one before; if that one is missing too, the report is recomputed from
the whole store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightshift import schemas
from knightshift.operators import activity, reports, stats
from knightshift.sources.game_store import GameStore, committed_folders


@dataclass(frozen=True, eq=False)
class Additive:
    """A report that is a sum over games: `count` gives its `counts` per `keys`, all of them 0 where no game is left.

    `finish` turns these counts into the report's own columns.
    """

    name: str
    keys: Sequence[str]
    counts: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda counts: counts


OPENINGS = Additive("openings", ["Opening"], [*reports.ratings.BAND_COLUMNS, "Total"], reports.opening_crosstab, reports.most_played)
PLIES = Additive("plies", ["Plies"], ["games", *(c for _, c in reports.RESULT_COUNTS)], reports.length_counts,
                 lambda counts: counts.drop("games"))
SQUARES = Additive("squares", ["Piece", "Location"], ["Count"], reports.piece_square_counts)
DAILY_OPENINGS = Additive("daily_openings", ["day", "opening"], ["games"], activity.daily_opening_counts)
HOURLY_RESULTS = Additive("hourly_results", ["window_start"], ["white_wins", "black_wins", "draws", "other"], activity.hourly_results)
MONTHLY_WINS = Additive("monthly_wins", ["month", "player"], ["wins"], activity.monthly_wins, activity.leaders)
OPENING_TREND = Additive("opening_trend", ["month", "opening"], ["games"], stats.openings_by_month, stats.month_shares)


class IncrementalReports:
    """Additive reports of a `GameStore`, each with one saved version per batch."""

    def __init__(self, store: GameStore, kept: Sequence[Additive]):
        self.store, self.kept = store, kept

    def folder(self, report: Additive) -> str:
        return f"{self.store.root}/versions/{report.name}"

    def versions(self, report: Additive) -> list[str]:
        """Batches that the report has a version for."""
        return [p.rstrip("/").rsplit("batch=", 1)[1] for p in committed_folders(self.store.spark, self.folder(report))]

    def update(self, batch_id: str) -> None:
        """Save every report as of `batch_id`, after that batch is committed to the store."""
        done = {report: self.versions(report) for report in self.kept}
        due = [report for report in self.kept if batch_id not in done[report]]
        if not due:
            return
        earlier = [b for b in self.store.batch_ids() if b < batch_id]
        changed = self.store.changes(batch_id, earlier).persist(StorageLevel.MEMORY_AND_DISK)
        added = changed.select(*schemas.GAME_COLUMNS)
        removed = changed.where(F.col("old_site").isNotNull()).select(*[F.col(f"old_{c}").alias(c) for c in schemas.GAME_COLUMNS])
        try:
            for report in due:
                if earlier and earlier[-1] not in done[report]:
                    counts = report.count(self.store.newest([*earlier, batch_id]))
                else:
                    minus = report.count(removed).select(*report.keys, *[(-F.col(c)).alias(c) for c in report.counts])
                    counts = report.count(added).select(*report.keys, *report.counts).unionByName(minus)
                    if earlier:
                        counts = counts.unionByName(self.counts(report, earlier[-1]))
                total = counts.groupBy(*report.keys).agg(*[F.sum(c).alias(c) for c in report.counts])
                played = sum((F.col(c) for c in report.counts), F.lit(0)) > 0
                total.where(played).write.mode("overwrite").parquet(f"{self.folder(report)}/batch={batch_id}")
        finally:
            changed.unpersist()

    def counts(self, report: Additive, batch_id: str) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.folder(report)}/batch={batch_id}")

    def latest(self, report: Additive) -> DataFrame:
        """The report over the store's games, brought up to date if the store is ahead."""
        ids = self.store.batch_ids()
        if not ids:
            return report.finish(report.count(self.store.newest([])))
        self.update(ids[-1])
        return report.finish(self.counts(report, ids[-1]))
