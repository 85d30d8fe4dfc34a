"""Data quality expectations that tickets must pass to enter silver, plus report-only checks."""

from faultdesk.functions.decision import is_on_battery
from faultdesk.functions.expressions import all_of, any_of, is_not_true, quoted
from faultdesk.functions.network import COAX, FIBRE, HAS_TECHNOLOGY, Technology


def expect_not_null(column: str) -> str:
    """Check that the column is not null."""
    return f"{column} IS NOT NULL"


def expect_ordered(start: str, end: str) -> str:
    """Check that both timestamps are non-null and ``end`` is not before ``start``."""
    return f"{end} >= {start}"


def expect_non_negative(column: str) -> str:
    """Check that the column is non-null and non-negative.

    NaN passes. It is checked explicitly because Parquet statistics exclude NaN, so predicate
    pushdown of a plain comparison could skip pages that contain it.
    """
    return f"({column} >= 0 OR isnan({column}))"


# Keyed by the rejection reason reported when the expectation is false or null.
EXPECTATIONS = {
    "ticket_nulo": expect_not_null("ticket"),
    "tecnologia_invalida": HAS_TECHNOLOGY,
    "tiempos_incoherentes": expect_ordered("hora_caida", "hora_restablecimiento"),
    "voltaje_invalido": expect_non_negative("fuente_voltaje"),
    "amperaje_invalido": expect_non_negative("fuente_amperaje"),
}

_IS_OPEN = "hora_caida IS NOT NULL AND hora_restablecimiento IS NULL"

IS_VALID = all_of(EXPECTATIONS.values())
IS_VALID_OPEN_TICKET = all_of(
    {**EXPECTATIONS, "tiempos_incoherentes": _IS_OPEN}.values()
)


def rejection_reasons() -> str:
    """Build a comma-separated list of the names of all failed expectations."""
    reasons = (
        f"IF({is_not_true(check)}, {quoted(name)}, NULL)"
        for name, check in EXPECTATIONS.items()
    )
    return f"concat_ws(',', {', '.join(reasons)})"


def violation_conditions() -> dict[str, str]:
    """Map each check in the quality report to a predicate that matches the violating rows."""
    return {
        **{name: is_not_true(check) for name, check in EXPECTATIONS.items()},
        "rechazada": is_not_true(IS_VALID),
        "hfc_inconsistente": _has_other_technology_fields(COAX, FIBRE),
        "gpon_inconsistente": _has_other_technology_fields(FIBRE, COAX),
        "bateria_discrepante": f"flag_en_bateria != {is_on_battery()}",
    }


def _has_other_technology_fields(technology: Technology, other: Technology) -> str:
    mismatch_conditions = [
        f"{other.head_end_column} != ''",
        f"{other.end_points_column} > 0",
        f"fuente_monitoreo = '{other.monitor}'",
    ]
    return f"tecnologia = '{technology.name}' AND {any_of(mismatch_conditions)}"
