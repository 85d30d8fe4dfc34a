"""Dashboard KPI queries."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators import kpis, outages
from faultdesk.plans.reporting import refresh_dashboard
from faultdesk.queries.workspace import (
    compute_ticket_decisions,
    compute_gold,
    create_lakehouse_with_gold,
    compute_silver,
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fourteen KPI tables from one gold snapshot and return the executive summary."""
    return refresh_dashboard(create_lakehouse_with_gold(spark, data_dir))


def kpi_action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of tickets per recommended action: crew, wait or urgent technician."""
    return kpis.action_distribution(compute_ticket_decisions(spark, data_dir))


def kpi_actions_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of recommended actions by region."""
    return kpis.actions_by_region(compute_ticket_decisions(spark, data_dir))


def kpi_actions_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of recommended actions by technology (coax or fibre)."""
    return kpis.actions_by_technology(compute_ticket_decisions(spark, data_dir))


def kpi_self_restore_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by self-restore rate: how often their sectors recover without a site visit."""
    return kpis.self_restore_by_region(compute_gold(spark, data_dir))


def kpi_resolution_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outage resolution time by recommended action."""
    return kpis.resolution_by_action(compute_ticket_decisions(spark, data_dir))


def kpi_resolution_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outage resolution time by technology (coax or fibre)."""
    return kpis.resolution_by_technology(compute_ticket_decisions(spark, data_dir))


def kpi_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of affected customers per region and its share of the total."""
    return kpis.customers_by_region(compute_ticket_decisions(spark, data_dir))


def kpi_notifications_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications per regional chat group."""
    return kpis.notifications_by_group(compute_ticket_decisions(spark, data_dir))


def kpi_notification_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's notifications by reason."""
    return kpis.notification_reasons(compute_ticket_decisions(spark, data_dir))


def kpi_top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sectors with the most faults, to prioritise preventive maintenance."""
    return kpis.top_sectors(compute_ticket_decisions(spark, data_dir))


def kpi_impact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per impact level, most severe first."""
    return kpis.impact_distribution(compute_ticket_decisions(spark, data_dir))


def kpi_urgency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per urgency level, most urgent first."""
    return kpis.urgency_distribution(compute_ticket_decisions(spark, data_dir))


def kpi_battery_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's tickets and affected customers on nodes running on battery."""
    return kpis.battery_risk_by_region(compute_ticket_decisions(spark, data_dir))


def kpi_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full ticket history into a single row of KPIs."""
    return kpis.executive_summary(compute_gold(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the main KPIs for every combination of the region and technology filters."""
    return kpis.filter_totals(compute_ticket_decisions(spark, data_dir))


def network_fault_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fault totals by technology, head-end and interface."""
    return outages.compute_network_fault_totals(compute_silver(spark, data_dir))


def failing_elements_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of failed elements and sectors per region and month."""
    return outages.estimate_failing_elements(compute_silver(spark, data_dir))
