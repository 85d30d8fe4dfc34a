"""Synthetic source tables with deliberately corrupted data and a high rate of edge cases.

Timestamps lie on a coarse grid around two month ends, with up to one microsecond of jitter, so
that rows often tie, land exactly on a boundary, or miss it by the smallest possible amount.
"""

import math
from datetime import datetime, timedelta
from random import Random

from faultdesk.functions.decision import ACTIONS, OUTCOMES
from faultdesk.schema import BRONZE

EDGE_CASE_STRINGS = [
    "Corte de fibra",
    " corte de FIBRA ",
    'dijo "ya", luego\nse fue',
    "C:\\turno\\",
    'fin\\"',
    "línea\r\nsiguiente\tcon 🔌",
    "${spark.app.name}",
    " ",
    "",
    None,
]
UNPARSEABLE_VALUES = {
    "int": ["N/D", "1,250", "3.5", "99999999999", "1e3", "7\n", "\t7"],
    "double": ["53,4", "--", "1d", "inf", "nan", "0x10"],
    "boolean": ["sí", "2", "verdadero"],
    "timestamp_ntz": [
        "2026-02-30 10:15:00",
        "2026",
        "2026-1-5",
        "2026-01-05 10:15:00Z",
        "10:15",
    ],
}

_SECTORS = ["CP_1"] * 5 + ["CP_2", "CP_2", "cp_2", "CP_3", "", None]
_HEAD_ENDS = ["H1"] * 5 + ["H2", "", None]
_INTERFACES = ["GE0"] * 5 + ["GE1", "", None]
_VOLTAGES = [54.0, 55.5, 45.0, 45.0, 41.5, 49.99, 50.0, 0.0] * 3 + [
    math.nan,
    -1.0,
    None,
]
_FLAGS = [True, True, False, False, None]
_COUNTS = [0, 1, 2, 2, 9, None]
_EDGE_CASE_CUSTOMER_COUNTS = [2000, 2001, 10001, -1, None]
_IMPACTS = ["Bajo", "aLTO", " Alto", "CRITICO", "CRÍTICO", "casi alto", "", None]
_SOLUTIONS = ["Empalme", "empalme", "Ónix", "Zanja", "Reinicio", "", None]
_INVALID_AUDIT_TIMESTAMPS = ["ayer", "2025-10-31 10:00:00"]
_SPECIAL_VALUE_STRINGS = {"None": None, "nan": "NaN", "inf": "Infinity"}


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every source table except the scoring requests."""
    rng = Random(seed)
    alarm_ids = rng.sample(range(999_900, 10**6 + size), size // 2)
    tables = {
        "tickets_noc": [_random_ticket(rng, size) for _ in range(size)],
        "ticket_changes": [
            _random_change(rng, size, n) for n in rng.sample(range(size), size // 2)
        ],
        "send_audit": [_random_send_attempt(rng, size) for _ in range(size // 2)],
        "monitor_alarms": [_random_alarm(rng, n) for n in alarm_ids],
        "power_readings": [_random_reading(rng) for _ in range(size * 2)],
    }
    return {
        **{
            name: rows + rng.choices(rows, k=len(rows) // 10)
            for name, rows in tables.items()
        },
        "ticket_export": [_random_export_row(rng, size, n) for n in range(size // 2)],
        "pilot_scores": [_random_pilot_score(rng, size, n) for n in range(size // 2)],
        "service_cities": [
            {"ciudad": city, "departamento": "Altos", "region": region}
            for city, region in [
                ("Ícara", "SUR"),
                ("Zarzal", "SUR"),
                ("D'Arnel, Norte", "COSTA"),
            ]
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    base_time = rng.choice(
        [datetime(2025, 10, 31, 22)] * 3 + [datetime(2025, 11, 7, 23, 0)]
    )
    if rng.random() < 0.1:
        base_time = datetime(2025, 11, 30, 22) + timedelta(
            hours=rng.randrange(0, 400, 4)
        )
    minutes = rng.randrange(0, 300, 5) + rng.choice([0, 0, 0, 3])
    return base_time + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_ticket_id(rng: Random, size: int) -> str | None:
    return rng.choice(
        [f"TKT-{rng.randrange(size)}"] * 20 + ["TKT-HOT", "TKT-Ñ", "", None]
    )


def _random_ticket(rng: Random, size: int) -> dict:
    start = _random_timestamp(rng)
    minutes = rng.choice([0, 0.5, 5, 5, 10, 15] * 6 + [60, 3000, -5, None, None, None])
    return {
        **{
            name: rng.choice(_FLAGS)
            for name, dtype in BRONZE.items()
            if dtype == "boolean"
        },
        **{
            name: rng.choice(_COUNTS)
            for name, dtype in BRONZE.items()
            if dtype == "int"
        },
        "ticket": _random_ticket_id(rng, size),
        "region": rng.choice(["SUR", "SUR", "SUR ", "COSTA", "O'${x}\\", None]),
        "ciudad": rng.choice(["Ícara", "Zarzal 🔌", None]),
        "itsm_servicenow": rng.choice([f"N{rng.randrange(size)}", "", None]),
        "workorder_salesforce": rng.choice([f"N{rng.randrange(size)}", "", None]),
        "clientes_afectados": rng.choice(
            [rng.randrange(900)] * 9 + _EDGE_CASE_CUSTOMER_COUNTS
        ),
        "tecnologia": rng.choice(["HFC"] * 14 + ["GPON"] * 8 + ["hfc", "HFC ", None]),
        "cmts": rng.choice(_HEAD_ENDS),
        "olt": rng.choice(_HEAD_ENDS),
        "interfaz": rng.choice(_INTERFACES),
        "cable_padre": rng.choice(_SECTORS),
        "impacto": rng.choice(_IMPACTS),
        "urgencia": rng.choice(
            ["Baja", "Media", "alta", "Alta ", "Critica", "media-alta", None]
        ),
        "descripcion": rng.choice(EDGE_CASE_STRINGS),
        "avances": rng.choice(EDGE_CASE_STRINGS),
        "fuente_voltaje": rng.choice(_VOLTAGES),
        "fuente_amperaje": rng.choice([5.0, 1.25, 0.0] * 8 + [math.inf, -0.5, None]),
        "fuente_monitoreo": rng.choice(["CACTI", "ZABBIX", None]),
        "falla_simultanea_nodo_arpon": rng.choice([False] * 5 + [True, None]),
        "hora_caida": rng.choice([start] * 30 + [None]),
        "hora_restablecimiento": (
            None if minutes is None else start + timedelta(minutes=minutes)
        ),
        "forma_resolucion": rng.choice([*OUTCOMES, "otra", None]),
        "accion_recomendada": rng.choice([*ACTIONS, None]),
        "solucion_aplicada": rng.choice(_SOLUTIONS),
    }


def _random_change(rng: Random, size: int, change_id: int) -> dict:
    operation = rng.choice("IUUD")
    row = (
        {"ticket": _random_ticket_id(rng, size)}
        if operation == "D"
        else _random_ticket(rng, size)
    )
    return {
        "cambio_id": change_id,
        "operacion": operation,
        "ts_cambio": _random_timestamp(rng),
        **row,
    }


def _random_export_row(rng: Random, size: int, row_id: int) -> dict:
    row = {
        "fila_id": row_id,
        "archivo": f"semana {row_id % 3}.csv",
        "canal_origen": "web",
    }
    for name, value in _random_ticket(rng, size).items():
        text = _SPECIAL_VALUE_STRINGS.get(str(value), str(value))
        if BRONZE[name] != "string" and text:
            parseable = [
                text,
                f" {text} ",
                text.replace(" ", "T").replace("True", "YES"),
            ]
            text = rng.choice(
                parseable * 20
                + ["", "  ", rng.choice(UNPARSEABLE_VALUES[BRONZE[name]])]
            )
        row[name] = text
    return row


def _random_send_attempt(rng: Random, size: int) -> dict:
    return {
        "ticket": _random_ticket_id(rng, size),
        "grupo": rng.choice(["GRP_NOC_SUR", None]),
        "prioridad": "P2",
        "status_envio": rng.choice(
            ["enviado", "simulado", "error", "error", "ENVIADO", None]
        ),
        "error_msg": "",
        "ts_envio_utc": rng.choice(
            [_random_timestamp(rng).isoformat()] * 4 + _INVALID_AUDIT_TIMESTAMPS
        ),
    }


def _random_alarm(rng: Random, alarm_id: int) -> dict:
    return {
        "alarma_id": alarm_id,
        "gi": rng.choice([0, 1, 2, 2, 3, -1, None]),
        "cod_tecnologia": rng.choice([1, 1, 1, 2, 2, 2, 3, None]),
        "cabecera": rng.choice([*_HEAD_ENDS, "H3"]),
        "interfaz": rng.choice(_INTERFACES),
        "cable_padre": rng.choice(_SECTORS),
        "elementos": rng.choice([1, 4, None]),
        "cod_impacto": rng.choice([-1, 0, 1, 4, 5, None]),
        "cod_urgencia": rng.choice([0, 2, 3, None]),
        "descripcion": rng.choice(EDGE_CASE_STRINGS),
        "inicio": _random_timestamp(rng),
        "duracion_min": rng.choice([0, 90, -5, None]),
        "recibido": _random_timestamp(rng),
    }


def _random_reading(rng: Random) -> dict:
    measured_at = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 0, 0, 24]), microseconds=rng.choice([0, 1]))
    return {
        "nodo_id": rng.choice([1, 1, 1, 2, 2, 3, rng.randrange(4, 12)]),
        "cable_padre": rng.choice(_SECTORS),
        "ts": measured_at,
        "fuente_voltaje": rng.choice(_VOLTAGES + [44.0] * 20),
        "recibido": measured_at + delay,
    }


def _random_pilot_score(rng: Random, size: int, score_id: int) -> dict:
    probabilities = [0.0, 0.35, 0.35, 0.55, 0.79, 0.8, 0.95] * 3 + [math.nan, None]
    version = rng.choice([1, 2, 2, 3])
    return {
        "puntaje_id": score_id,
        "ticket": _random_ticket_id(rng, size // 4),
        "version_modelo": version,
        "ts": _random_timestamp(rng).replace(minute=0, second=0, microsecond=0),
        "p_despachar": rng.choice(probabilities),
        "p_esperar": 0.55 if version == 1 else rng.choice(probabilities),
        "p_urgente": 0.0 if version == 1 else rng.choice(probabilities),
        "decision_analista": rng.choice([*ACTIONS[: version + 1], "duda", None]),
    }
