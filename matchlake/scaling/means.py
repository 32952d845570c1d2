"""Exact means of arbitrary-precision decimals whose sums would not fit any decimal type.

Numbers are split into nine-digit limbs, and each limb is summed separately. Each group's few limb
sums then go through carry propagation and long division. Limb 0 ends at the thousandths digit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_LIMB_DIGITS = 9
_LIMB_BASE = 10**_LIMB_DIGITS
_WIDE_DECIMAL = "DECIMAL(38, 0)"


def rounded_means(
    counts_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's weighted mean, rounded half up to two decimal places.

    ``counts_df`` holds plain decimal strings in ``digits`` and their frequencies in ``uses``.
    """
    parsed_df = counts_df.selectExpr(
        *keys,
        "uses",
        "if(startswith(digits, '-'), -uses, uses) AS weight",
        "regexp_extract(digits, '^[+-]?([0-9]*)') AS whole",
        "regexp_extract(digits, '[.]([0-9]*)') || '000' AS fraction",
    )
    aligned_df = parsed_df.selectExpr(
        "*",
        f"(length(whole) + 2) div {_LIMB_DIGITS} AS top",
        f"""repeat('0', pmod(-length(whole) - 3, {_LIMB_DIGITS})) || whole || fraction
            || repeat('0', {_LIMB_DIGITS - 1}) AS padded""",
    )
    limbs_df = aligned_df.selectExpr(
        "*", f"posexplode(regexp_extract_all(padded, '.{{{_LIMB_DIGITS}}}', 0))"
    )
    limb_sums_df = limbs_df.groupBy(*keys, expr("top - pos AS place")).agg(
        expr("sum(cast(col AS DECIMAL(9, 0)) * weight) AS total"),
        expr("sum(if(pos = 0, uses, 0)) AS uses"),
    )
    # Every number has limb 0, so a group's limb positions are contiguous.
    group_sums_df = limb_sums_df.groupBy(*keys).agg(
        F.sum("uses").alias("uses"),
        expr("sort_array(collect_list(struct(place, total))) AS sums"),
    )
    signed_df = group_sums_df.selectExpr(
        "*", f"if({_propagate_carry_sql('limb.total')}.carry < 0, -1, 1) AS sign"
    )
    half_up_magnitude_sql = _propagate_carry_sql(
        "sign * limb.total + if(limb.place = 0, 5 * uses, 0)"
    )
    totals_df = signed_df.selectExpr("*", f"{half_up_magnitude_sql} AS magnitude")
    # Adding zero normalizes -0.0 to 0.0.
    mean_sql = f"sign * double({_long_division_sql('10 * uses')} || 'e-2') + 0D"
    return totals_df.selectExpr(*keys, f"{mean_sql} AS {output_col}")


def _propagate_carry_sql(limb_total_sql: str) -> str:
    """Build SQL that reduces ``sums`` to a ``carry`` and normalized ``limbs``.

    The result is in whole thousandths, with the most significant limb first.
    """
    limb_sql = f"pmod({limb_total_sql} + done.carry, {_LIMB_BASE})"
    return f"""aggregate(
        sums,
        named_struct('carry', 0L, 'limbs', cast(array() AS ARRAY<BIGINT>)),
        (done, limb) -> named_struct(
            'carry', ({limb_total_sql} + done.carry - {limb_sql}) div {_LIMB_BASE},
            'limbs', if(limb.place < 0, done.limbs, array_prepend(done.limbs, bigint({limb_sql})))))"""


def _long_division_sql(divisor_sql: str) -> str:
    """Build SQL for the integer quotient of ``magnitude`` and the divisor, as a digit string."""
    dividend_sql = f"(done.rest * {_LIMB_BASE} + limb)"
    return f"""aggregate(
        array_prepend(magnitude.limbs, magnitude.carry),
        named_struct('whole', '', 'rest', cast(0 AS {_WIDE_DECIMAL})),
        (done, limb) -> named_struct(
            'whole', done.whole || lpad(string({dividend_sql} div ({divisor_sql})), {_LIMB_DIGITS}, '0'),
            'rest', cast({dividend_sql} % ({divisor_sql}) AS {_WIDE_DECIMAL}))).whole"""
