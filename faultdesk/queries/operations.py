"""Queries for the on-shift operator: fault history, incidents, alarms and power telemetry."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.functions.network import ELEMENT_KEY
from faultdesk.operators import alarms, history, outages, power
from faultdesk.operators.layers import valid_tickets
from faultdesk.plans.telemetry import validate_readings
from faultdesk.queries.workspace import compute_silver, create_temp_lakehouse
from faultdesk.sources.feeds import ALARMS, READINGS, TICKETS


def prior_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three solutions applied in each ticket's sector before its outage began."""
    return history.get_prior_solutions(compute_silver(spark, data_dir))


def element_prior_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three prior solutions for each ticket's element (head-end and interface)."""
    return history.get_prior_solutions(compute_silver(spark, data_dir), ELEMENT_KEY)


def fault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior fault and self-restore statistics for each ticket's element and sector."""
    return history.compute_fault_history(compute_silver(spark, data_dir))


def solutions_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common solutions by technology, symptom and power signals."""
    return history.rank_solutions_by_pattern(
        valid_tickets(TICKETS.read(spark, data_dir))
    )


def similar_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar closed tickets for each open ticket, using exact search."""
    return history.find_similar_tickets(TICKETS.read(spark, data_dir))


def open_ticket_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action for each open ticket, with its sector's history and latest solution."""
    return history.open_ticket_triage(
        TICKETS.read(spark, data_dir), compute_silver(spark, data_dir)
    )


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements that failed again within a week of being restored."""
    return outages.find_repeat_faults(compute_silver(spark, data_dir))


def sector_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's downtime intervals, merging overlaps to avoid double counting."""
    return outages.compute_sector_downtime(compute_silver(spark, data_dir))


def sector_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly downtime and availability per sector for the service-level report."""
    return outages.compute_sector_availability(sector_downtime(spark, data_dir))


def crew_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent demand for crews and technicians per region and day."""
    return outages.compute_crew_peak_demand(compute_silver(spark, data_dir))


def linked_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets into incidents: connected components over shared case ids and work orders."""
    return outages.group_linked_tickets(TICKETS.read(spark, data_dir))


def monitoring_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ticket to the nearest alarm on its element to check that it was detected."""
    return alarms.match_nearest_alarm(
        compute_silver(spark, data_dir), ALARMS.read(spark, data_dir)
    )


def alarms_without_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitoring alarms with no matching ticket."""
    tickets = TICKETS.read(spark, data_dir)
    return alarms.find_unmatched_alarms(ALARMS.read(spark, data_dir), tickets)


def simultaneous_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coax and fibre alarms in the same sector within five minutes of each other."""
    return alarms.find_simultaneous_failures(ALARMS.read(spark, data_dir))


def nodes_on_battery_at_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and operator-reported counts of nodes on battery at each coax outage."""
    readings = READINGS.read(spark, data_dir)
    return power.count_nodes_on_battery_at_outage(
        compute_silver(spark, data_dir), readings
    )


def battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's on-battery episodes, with minimum voltage and mains power restoration."""
    return power.find_battery_episodes(READINGS.read(spark, data_dir))


def power_telemetry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings, quarantine invalid ones and report where telemetry is unreliable."""
    return validate_readings(
        create_temp_lakehouse(spark), READINGS.read(spark, data_dir)
    )
