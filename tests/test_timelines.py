"""Example-based tests for the time-series operators on tickets, alarms and readings."""

from datetime import date, datetime

from faultdesk.operators import alarms, history, outages, power
from faultdesk.operators.layers import to_silver
from faultdesk.schema import ALARM, READING
from tests.builders import POWER_CUT_SIGNALS, time_at, create_df, ticket, values
from tests.compare import assert_same_rows


def build_silver_df(spark, *tickets):
    return to_silver(create_df(spark, list(tickets)))


def create_alarms_df(spark, *start_times, technologies=None):
    """Create alarms on the test tickets' element and sector, with IDs starting at 1."""
    location = {"cabecera": "CMTS_1", "interfaz": "GE0", "cable_padre": "CP_1"}
    technology_codes = technologies or [1] * len(start_times)
    rows = [
        {"alarma_id": alarm_id, "inicio": start, "cod_tecnologia": code, **location}
        for alarm_id, (start, code) in enumerate(zip(start_times, technology_codes), 1)
    ]
    return create_df(spark, rows, ALARM)


def create_readings_df(spark, *readings):
    """Create a readings DataFrame from (node ID, minute, voltage) tuples."""
    rows = [
        {
            "nodo_id": node_id,
            "cable_padre": "CP_1",
            "ts": time_at(minute),
            "fuente_voltaje": voltage,
        }
        for node_id, minute, voltage in readings
    ]
    return create_df(spark, rows, READING)


def test_prior_solutions_use_strictly_earlier_closures_and_break_ties_by_ticket_id(
    spark,
):
    close_minutes = {"oldest": 10, "b": 20, "a": 20, "latest": 30, "just then": 40}
    prior_tickets = [
        ticket(name, end=end, solucion_aplicada="Empalme")
        for name, end in close_minutes.items()
    ]
    silver_df = build_silver_df(
        spark, *prior_tickets, ticket("no note", end=35), ticket("now", start=40)
    )
    actual_df = history.get_prior_solutions(silver_df).filter("ticket = 'now'")
    assert values(actual_df, "orden", "ticket_previo") == {1: "latest", 2: "a", 3: "b"}


def test_downtime_merges_adjacent_intervals_and_splits_on_microsecond_gap(spark):
    silver_df = build_silver_df(
        spark,
        ticket("long", 0, 200),
        ticket("inside", 70, 80),
        ticket("touching", 200, 210),
        ticket("apart", hora_caida=time_at(210, 1), end=220),
    )
    periods = values(
        outages.compute_sector_downtime(silver_df), "inicio", "minutos", "n_tickets"
    )
    assert periods == {time_at(0): (210, 3), time_at(210, 1): (9, 1)}


def test_downtime_is_split_at_month_boundary(spark):
    cross_month_ticket = ticket(
        hora_caida=datetime(2026, 1, 31, 23), hora_restablecimiento=datetime(2026, 2, 8)
    )
    report_df = outages.compute_sector_availability(
        outages.compute_sector_downtime(build_silver_df(spark, cross_month_ticket))
    )
    assert values(report_df, "mes", "minutos_caido", "pct_disponibilidad") == {
        "2026-01": (60, 99.866),
        "2026-02": (7 * 24 * 60, 75.0),
    }


def test_crew_demand_excludes_wait_tickets_and_carries_jobs_past_midnight(spark):
    silver_df = build_silver_df(
        spark,
        ticket("overnight", 0, 24 * 60),
        ticket("first", 10, 20),
        ticket("right after", 20, 30),
        ticket("waiting", 10, 30, **POWER_CUT_SIGNALS),
    )
    assert values(
        outages.compute_crew_peak_demand(silver_df), "dia", "pico", "momento_pico"
    ) == {
        date(2025, 10, 6): (2, time_at(10)),
        date(2025, 10, 7): (1, datetime(2025, 10, 7)),
    }


def test_matches_nearest_alarm_and_finds_unmatched_alarms(spark):
    tickets_df = create_df(
        spark, [ticket("tie"), ticket("far", 1000, 1001), ticket("none", 3000, 3001)]
    )
    alarms_df = create_alarms_df(
        spark, time_at(7.5), time_at(-7.5), time_at(1240), time_at(3240, 1)
    )
    matched_df = alarms.match_nearest_alarm(to_silver(tickets_df), alarms_df)
    assert values(matched_df, "ticket", *matched_df.columns[-3:]) == {
        "tie": (1, 7, True),
        "far": (3, 240, False),
        "none": (None, None, False),
    }
    assert [
        row.alarma_id
        for row in alarms.find_unmatched_alarms(alarms_df, tickets_df).collect()
    ] == [4]


def test_simultaneous_failures_match_other_technology_within_five_minutes(spark):
    alarms_df = create_alarms_df(
        spark,
        time_at(0),
        time_at(-5),
        time_at(5),
        time_at(5, 1),
        technologies=[1, 2, 2, 2],
    )
    actual_df = alarms.find_simultaneous_failures(alarms_df)
    assert values(actual_df, "alarma_id", "n_contrapartes", "primera_contraparte") == {
        1: (2, time_at(-5)),
        2: (1, time_at(0)),
        3: (1, time_at(0)),
    }


def test_counts_distinct_nodes_on_battery_within_fifteen_minute_lookback(spark):
    readings_df = create_readings_df(
        spark, (1, 10, 45), (1, 14, 44), (1, 15, 54), (2, 0, 45), (3, 15, 50)
    )
    silver_df = build_silver_df(
        spark, ticket("both", 15), ticket("one", hora_caida=time_at(15, 1))
    )
    actual_df = power.count_nodes_on_battery_at_outage(silver_df, readings_df)
    assert values(actual_df, "ticket", "nodos_en_bateria") == {"both": 2, "one": 1}


def test_battery_episode_ends_on_mains_power_or_gap_in_readings(spark):
    voltage_by_minute = {0: 48, 5: 0, 15: 46, 20: 54, 25: 47, 41: 45, 60: 54}
    episodes_df = power.find_battery_episodes(
        create_readings_df(spark, *((1, *pair) for pair in voltage_by_minute.items()))
    )
    assert_same_rows(
        episodes_df.collect(),
        [
            (1, time_at(0), time_at(15), 2, 46.0, time_at(20)),
            (1, time_at(25), time_at(25), 1, 47.0, None),
            (1, time_at(41), time_at(41), 1, 45.0, None),
        ],
    )
