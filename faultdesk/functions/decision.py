"""Dispatch decision rules: send a crew, wait for power to return, or send an urgent technician.

Simultaneous damage to both networks is urgent. Several nodes on battery in one sector, with the
outage confirmed by monitoring, indicate a power cut that will resolve without intervention. All
other faults need a crew.
"""

from typing import NamedTuple

from faultdesk.functions.expressions import all_of, case_when, is_true
from faultdesk.functions.network import COAX
from faultdesk.functions.numbers import rounded_ratio

MAINS_VOLTS = 50
POWER_CUT_NODES = 2


class DecisionBranches(NamedTuple):
    """A label for each decision branch. Field order matches the model's label order."""

    dispatch: str
    wait: str
    urgent: str


# Branch labels for actions, recorded outcomes, justifications and column names.
ACTIONS = DecisionBranches(
    "DESPACHAR_CUADRILLA", "ESPERAR_AUTORRESTABLECIMIENTO", "TECNICO_URGENTE"
)
OUTCOMES = DecisionBranches("CUADRILLA", "AUTORRESTABLECIMIENTO", "TECNICO_URGENTE")
CAUSES = DecisionBranches("SIN_CAUSA_EXTERNA", "CORTE_ELECTRICO", "FALLA_SIMULTANEA")
SHORT_NAMES = DecisionBranches("despachar", "esperar", "urgente")
PROBABILITY_COLUMNS = DecisionBranches(*(f"p_{name}" for name in SHORT_NAMES))

SEVERE_DAMAGE_COLUMN = "falla_simultanea_nodo_arpon"
MAX_PROBABILITY = f"greatest({', '.join(PROBABILITY_COLUMNS)})"


def is_battery_voltage(mains_volts: float = MAINS_VOLTS) -> str:
    """Check that the backup supply voltage is positive but below the mains threshold."""
    return f"(fuente_voltaje > 0 AND fuente_voltaje < {mains_volts})"


def is_on_battery(mains_volts: float = MAINS_VOLTS) -> str:
    """Check whether the ticket's node is on battery; never null. Only coax nodes have batteries."""
    return is_true(f"tecnologia = '{COAX.name}' AND {is_battery_voltage(mains_volts)}")


def is_power_cut(min_nodes: int = POWER_CUT_NODES) -> str:
    """Check whether the ticket's signals indicate a power cut in its sector."""
    has_min_nodes = f"nodos_sector_en_bateria >= {min_nodes}"
    return all_of(["flag_en_bateria", has_min_nodes, "correlacion_grafica_monitoreo"])


def select_branch(
    labels: DecisionBranches = ACTIONS, min_nodes: int = POWER_CUT_NODES
) -> str:
    """Build a CASE expression that maps a ticket's signals to one of the branch labels."""
    conditions = {
        labels.urgent: SEVERE_DAMAGE_COLUMN,
        labels.wait: is_power_cut(min_nodes),
    }
    return case_when(conditions, otherwise=labels.dispatch)


def count_action(action: str) -> str:
    """Build an aggregate that counts the rows with the given recommended action."""
    return f"count_if(accion_recomendada = '{action}')"


def most_probable_branch(labels: DecisionBranches = ACTIONS) -> str:
    """Select the branch label with the highest predicted probability; ties go to the first."""
    return case_when(
        {
            label: f"{p} = {MAX_PROBABILITY}"
            for label, p in zip(labels, PROBABILITY_COLUMNS)
        }
    )


def self_restore_rate(
    restored_count: str = "count_if(restablecio_autonomo)",
    fault_count: str = "count(*)",
) -> str:
    """Compute the fraction of faults resolved without a site visit, rounded to three decimals."""
    return rounded_ratio(restored_count, fault_count, 3)
