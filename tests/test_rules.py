"""Unit tests for the business rules."""

import math

import pytest

from faultdesk.functions.decision import ACTIONS
from faultdesk.functions.expressions import quoted
from faultdesk.functions.notification import CURRENT_RULE
from faultdesk.functions.numbers import rounded_ratio
from faultdesk.operators.alerts import alert_queue
from faultdesk.operators.layers import to_silver
from faultdesk.operators.quality import get_rejected_rows
from faultdesk.schema import ALERT, GOLD, SILVER
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import (
    POWER_CUT_SIGNALS,
    time_at,
    create_df,
    build_gold_df,
    ticket,
    values,
)


def test_silver_keeps_valid_tickets_and_rejected_rows_list_all_reasons(spark):
    bronze_df = create_df(
        spark,
        [
            ticket("plain"),
            ticket("instant", end=0),
            ticket("nan", fuente_voltaje=math.nan),
            ticket(None),
            ticket("lower", tecnologia="hfc"),
            ticket("open", end=None),
            ticket("backwards", end=-1),
            ticket(
                "several", tecnologia=None, fuente_voltaje=-0.1, fuente_amperaje=None
            ),
        ],
    )
    assert {row.ticket for row in to_silver(bronze_df).collect()} == {
        "plain",
        "instant",
        "nan",
    }
    assert values(get_rejected_rows(bronze_df), "ticket", "motivos") == {
        None: "ticket_nulo",
        "lower": "tecnologia_invalida",
        "open": "tiempos_incoherentes",
        "backwards": "tiempos_incoherentes",
        "several": "tecnologia_invalida,voltaje_invalido,amperaje_invalido",
    }


def test_battery_flag_is_derived_from_voltage_ignoring_input_flag(spark):
    rows = [
        ticket(str(v), fuente_voltaje=v) for v in (0.0, 0.01, 49.99, 50.0, math.nan)
    ]
    rows.append(
        ticket("fibre", tecnologia="GPON", fuente_voltaje=45.0, flag_en_bateria=True)
    )
    flags = values(to_silver(create_df(spark, rows)), "ticket", "flag_en_bateria")
    assert {name for name, flag in flags.items() if flag} == {"0.01", "49.99"}
    assert None not in flags.values()


def test_duration_truncates_timestamps_to_seconds_and_result_to_minutes(spark):
    rows = [
        ticket("59 s", end=59 / 60),
        ticket("119 s", end=119 / 60, tiempo_resolucion_min=500),
        ticket("59.1 s", hora_caida=time_at(0, 900_000), end=1),
    ]
    minutes = values(
        to_silver(create_df(spark, rows)), "ticket", "tiempo_resolucion_min"
    )
    assert minutes == {"59 s": 0, "119 s": 1, "59.1 s": 1}


def test_severities_are_title_cased_without_trimming(spark):
    expected = {
        "aLTO": "Alto",
        " alto": " Alto",
        "CRÍTICO": "Crítico",
        "medio-alto": "Medio-alto",
    }
    silver_df = to_silver(
        create_df(spark, [ticket(text, impacto=text) for text in expected])
    )
    assert values(silver_df, "ticket", "impacto") == expected


def test_recommended_action(spark):
    rows = [
        ticket("cut", **POWER_CUT_SIGNALS, accion_recomendada=ACTIONS.urgent),
        ticket("one node", **{**POWER_CUT_SIGNALS, "nodos_sector_en_bateria": 1}),
        ticket(
            "unconfirmed",
            **{**POWER_CUT_SIGNALS, "correlacion_grafica_monitoreo": None},
        ),
        ticket("fibre", **POWER_CUT_SIGNALS, tecnologia="GPON"),
        ticket("cut and damage", **POWER_CUT_SIGNALS, falla_simultanea_nodo_arpon=True),
        ticket(
            "cut, damage unknown", **POWER_CUT_SIGNALS, falla_simultanea_nodo_arpon=None
        ),
    ]
    assert values(build_gold_df(spark, rows), "ticket", "accion_recomendada") == {
        "cut": ACTIONS.wait,
        "one node": ACTIONS.dispatch,
        "unconfirmed": ACTIONS.dispatch,
        "fibre": ACTIONS.dispatch,
        "cut and damage": ACTIONS.urgent,
        "cut, damage unknown": ACTIONS.wait,
    }


def test_sector_statistics_count_null_outcomes_and_distinguish_null_from_empty_keys(
    spark,
):
    rows = [ticket(restablecio_autonomo=outcome) for outcome in (True, False, None)]
    rows += [ticket(cable_padre=None, restablecio_autonomo=n == 0) for n in range(16)]
    rows += [ticket(cable_padre="")]
    gold_df = build_gold_df(spark, rows)
    assert gold_df.count() == len(rows)
    assert values(
        gold_df, "cable_padre", "n_fallas_sector", "pct_autorrestablecimiento_sector"
    ) == {
        "CP_1": (3, 0.333),
        None: (16, 0.063),
        "": (1, 0.0),
    }


def test_layers_and_alerts_match_declared_schemas(spark):
    gold_df = build_gold_df(spark, [ticket()])
    assert to_silver(create_df(spark, [ticket()])).dtypes == list(SILVER.items())
    assert gold_df.dtypes == list(GOLD.items())
    assert alert_queue(gold_df).dtypes == list(ALERT.items())


def test_notification_rule_customer_threshold_is_exclusive(spark):
    rows = [ticket(str(n), clientes_afectados=n) for n in (None, 2000, 2001)]
    rows.append(ticket("damage", falla_simultanea_nodo_arpon=True))
    result_df = create_df(spark, rows).selectExpr(
        "ticket", f"{CURRENT_RULE.fires()} AS fires"
    )
    expected = {"None": False, "2000": False, "2001": True, "damage": False}
    assert values(result_df, "ticket", "fires") == expected


def test_alert_priorities_reasons_and_message(spark):
    high_severity = {"impacto": "ALTO", "urgencia": "Critica"}
    cases = {
        "all": {"nodo_vip": True, "clientes_afectados": 2500, **high_severity},
        "many": {"clientes_afectados": 2001},
        "no city": {"nodo_vip": True, "ciudad": None},
        "damage": {"falla_simultanea_nodo_arpon": True},
        "stale flag": {},
    }
    rows = [
        ticket(name, requiere_notificacion=True, **overrides)
        for name, overrides in cases.items()
    ]
    alerts_df = alert_queue(
        build_gold_df(spark, [*rows, ticket("not flagged", nodo_vip=True)])
    )
    all_reasons = "NODO_VIP | MAS_2000_CLIENTES(2500) | IMPACTO_ALTO | URGENCIA_CRITICA"
    assert values(alerts_df, "ticket", "prioridad", "motivo_notificacion") == {
        "all": ("P1", all_reasons),
        "many": ("P3", "MAS_2000_CLIENTES(2001)"),
        "no city": ("P2", "NODO_VIP"),
        "damage": ("P1", ""),
        "stale flag": ("P3", ""),
    }
    messages = values(alerts_df, "ticket", "mensaje")
    assert messages["no city"] is None
    assert messages["all"] == (
        "[NOC-P1] Ticket: all | Ciudad: Ñapurí (SUR) | Tec: HFC | Accion: DESPACHAR_CUADRILLA"
        f" | Clientes afectados: 2500 | Impacto: Alto | Urgencia: Critica | Motivo: {all_reasons}"
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    ratios = [("201", "200", 2), ("-5", "2", 0), ("96", "101", 3), ("1", "0", 1)]
    actual = (
        spark.range(1).selectExpr(*(rounded_ratio(*ratio) for ratio in ratios)).first()
    )
    assert tuple(actual) == (1.01, -3.0, 0.95, None)


def test_quoted_strings_round_trip_through_sql(spark):
    texts = [text for text in EDGE_CASE_STRINGS if text is not None] + [
        "it's",
        "\\'",
        "\\u0041",
    ]
    assert list(spark.sql("SELECT " + ", ".join(map(quoted, texts))).first()) == texts
