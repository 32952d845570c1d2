"""Extract goals and cards from nested Bronze match records, ignoring entries without a player."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, flatten, size

from matchlake.functions.text import is_not_blank


def goal_minutes(scorers: Column) -> Column:
    """Return the minute string of each goal in a team's scorer list, or an empty array if none."""
    valid_scorers = F.filter(
        scorers, lambda entry: is_not_blank(entry["player"]) & entry["gols"].isNotNull()
    )
    return coalesce(flatten(valid_scorers["gols"]), array())


def goal_count(scorers: Column) -> Column:
    """Count the goals in a team's scorer list."""
    return size(goal_minutes(scorers))


def card_minutes(cards: Column) -> Column:
    """Return the minute string of each card in the array."""
    return F.filter(cards, lambda card: is_not_blank(card["player"]))["time"]
