"""Deterministic hash-based surrogate keys, consistent across runs and tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, lower, md5, to_binary, trim, upper

_SEPARATOR = "_"


def match_key(
    season: Column | str,
    round_no: Column | str,
    home: Column | str,
    away: Column | str,
    match_date: Column | str,
) -> Column:
    """Build a match key. Null fields are skipped, so a match with an invalid date still gets one.

    The competition is not part of the key, so matches missing both clubs can collide.
    """
    return md5(concat_ws(_SEPARATOR, season, round_no, home, away, match_date))


def name_key(name: Column | str) -> Column:
    """Build a club or stadium key from the trimmed, upper-cased name. Nulls are preserved."""
    return md5(_normalize_name(name))


def player_key(player: Column | str, club: Column | str) -> Column:
    """Build a key from the trimmed, upper-cased player and club names. A null club is skipped."""
    return md5(concat_ws(_SEPARATOR, _normalize_name(player), _normalize_name(club)))


def key_to_binary(key: Column | str) -> Column:
    """Convert a hex key to binary, preserving sort order. Hex keys do not compress in shuffles."""
    return to_binary(key, lit("hex"))


def key_to_hex(key: Column | str) -> Column:
    """Convert a key produced by ``key_to_binary`` back to a lower-case hex string."""
    return lower(F.hex(key))


def _normalize_name(name: Column | str) -> Column:
    return upper(trim(name))
