"""Alert triggers, priorities and message templates for the regional chat groups."""

from dataclasses import dataclass
from string import Formatter
from typing import NamedTuple

from faultdesk.functions.decision import ACTIONS
from faultdesk.functions.expressions import any_of, case_when, is_true, is_in, quoted

# Severity levels in ascending order.
IMPACTS = ("Bajo", "Medio", "Alto", "Critico")
URGENCIES = ("Baja", "Media", "Alta", "Critica")
HIGH, CRITICAL = 2, 3

PRIORITIES = ("P1", "P2", "P3")

# Group name and message templates; placeholders in braces are column names.
GROUP_FORMAT = "GRP_NOC_{region}"
MESSAGE_FORMAT = (
    "[NOC-{prioridad}] Ticket: {ticket} | Ciudad: {ciudad} ({region}) | Tec: {tecnologia}"
    " | Accion: {accion_recomendada} | Clientes afectados: {clientes_afectados}"
    " | Impacto: {impacto} | Urgencia: {urgencia} | Motivo: {motivo_notificacion}"
)


class AlertTrigger(NamedTuple):
    """A condition that is sufficient on its own to raise an alert."""

    name: str
    condition: str
    reason_format: str


@dataclass(frozen=True)
class NotificationRule:
    """Alert on VIP nodes, above a customer threshold, or at a minimum impact or urgency level."""

    customers: int = 2000
    severity: int = HIGH

    def triggers(self) -> list[AlertTrigger]:
        """Return the rule's triggers in the order they appear in messages."""
        impacts = IMPACTS[self.severity :]
        urgencies = URGENCIES[self.severity :]
        return [
            AlertTrigger("nodo_vip", "nodo_vip", "NODO_VIP"),
            AlertTrigger(
                f"clientes_gt_{self.customers}",
                f"clientes_afectados > {self.customers}",
                f"MAS_{self.customers}_CLIENTES({{clientes_afectados}})",
            ),
            _build_severity_trigger("impacto", impacts, "IMPACTO_{impacto}"),
            _build_severity_trigger("urgencia", urgencies, "URGENCIA_{urgencia}"),
        ]

    def fires(self) -> str:
        """Check whether any trigger matches; never null."""
        return is_true(any_of(trigger.condition for trigger in self.triggers()))

    def reasons(self) -> str:
        """Concatenate the reasons of all matching triggers; empty if none match."""
        reasons = (
            f"IF({trigger.condition}, {format_template(trigger.reason_format)}, NULL)"
            for trigger in self.triggers()
        )
        return f"upper(concat_ws(' | ', {', '.join(reasons)}))"


CURRENT_RULE = NotificationRule()


def format_template(template: str) -> str:
    """Replace each ``{column}`` placeholder with its value; null if any of the values is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(quoted(literal))
        if column:
            parts.append(f"string({column})")
    return f"concat({', '.join(parts)})"


def priority() -> str:
    """Assign P1 to urgent or critical faults, P2 to high severity or VIP nodes, otherwise P3."""
    p1, p2, p3 = PRIORITIES
    is_urgent = f"accion_recomendada = '{ACTIONS.urgent}'"
    conditions = {
        p1: any_of([is_urgent, _severity_is(CRITICAL)]),
        p2: any_of([_severity_is(HIGH), "nodo_vip"]),
    }
    return case_when(conditions, otherwise=p3)


def _severity_is(level: int) -> str:
    return f"impacto = '{IMPACTS[level]}' OR urgencia = '{URGENCIES[level]}'"


def _build_severity_trigger(
    column: str, levels: tuple[str, ...], reason_format: str
) -> AlertTrigger:
    return AlertTrigger(
        "_".join([column, *levels]).lower(), is_in(column, levels), reason_format
    )
