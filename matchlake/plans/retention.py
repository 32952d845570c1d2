"""PII retention: mask player and coach names in seasons past the retention period."""

from matchlake.operators.privacy import mask_expired_names
from matchlake.plans import increments, layers
from matchlake.plans.lake import Lake
from matchlake.sources.tables import overwrite_all

# Tables that contain player or coach names, or IDs derived from them.
_SILVER_PII_TABLES = ("fact_match", "fact_goal", "fact_card", "dim_player")
_GOLD_PII_TABLES = ("scorer_ranking", "coach_performance")


def purge_names(lake: Lake, first_retained_season: int) -> None:
    """Mask names before ``first_retained_season`` in Bronze, and rebuild the downstream tables.

    All matches, goals and cards are preserved, and no copy of a replaced row remains in Bronze,
    Silver or Gold. Rerun an interrupted purge to complete it. The landing folder, protected layer
    and published copies are not modified: expire the landing files and rebuild the rest separately.
    """
    bronze = lake.table("matches")
    tables = [bronze.batch(batch_id) for batch_id in bronze.batches()] or [bronze]
    overwrite_all(
        {
            table: mask_expired_names(table.read(), first_retained_season)
            for table in tables
        }
    )
    if lake.table("fact_match").batches():
        increments.update_layers(lake, start_over=True)
    else:
        layers.build_silver(lake, _SILVER_PII_TABLES)
        layers.build_gold(lake, _GOLD_PII_TABLES)
