"""Layout of the lake's layers and tables under a single storage root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from matchlake.sources.audit_log import AuditLog
from matchlake.sources.catalog import Schema
from matchlake.sources.tables import Table

FACTS = ("fact_match", "fact_goal", "fact_card", "fact_stat")
DIMENSIONS = ("dim_club", "dim_stadium", "dim_player")
MARTS = (
    "standings",
    "home_away_performance",
    "scorer_ranking",
    "season_goal_trend",
    "stat_averages",
    "cards_by_club",
    "coach_performance",
    "goal_minute_histogram",
)
PROTECTED = ("protected_players", "protected_matches")

LAYERS = {
    "bronze": ("matches",),
    "silver": FACTS + DIMENSIONS,
    "gold": MARTS,
    "security": PROTECTED,
}
LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}


@dataclass(frozen=True)
class Lake:
    """A storage root with one folder per layer and one subfolder per table.

    ``by_season`` partitions the Silver fact tables by season, so individual seasons can be
    refreshed and read. ``bronze_path`` points to a Bronze table stored outside the root.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    by_season: bool = False
    bronze_path: str | None = None

    def folder(self, name: str) -> str:
        """Return the path of a top-level folder, such as a layer or the ``landing`` zone."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> Table:
        """Return one of the 18 layer tables by name."""
        path = f"{self.folder(LAYER_OF[name])}/{name}"
        if name == "matches" and self.bronze_path:
            path = self.bronze_path
        partition_by = "season" if self.by_season and name in FACTS else None
        return Table(self.spark, path, self.format, partition_by)

    def side_table(
        self, folder: str, name: str, partition_by: str | None = None
    ) -> Table:
        """Return an auxiliary table outside the layers, such as a quarantine table or extract."""
        return Table(
            self.spark, f"{self.folder(folder)}/{name}", self.format, partition_by
        )

    def schema(self, name: str) -> Schema:
        """Return a catalog schema whose tables are stored under the lake root."""
        return Schema(self.spark, name, f"{self.folder('catalog')}/{name}", self.format)

    @property
    def audit(self) -> AuditLog:
        """The audit log for tasks run on this lake."""
        return AuditLog(self.spark, self.folder("audit"))
