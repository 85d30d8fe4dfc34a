"""Schemas of the source tables and the bronze, silver and gold layers.

Column names and coded values are in Spanish to match the operations centre's source systems.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# A raw ticket as stored in the operational database.
BRONZE: Schema = {
    "ticket": "string",
    "region": "string",
    "departamento": "string",
    "ciudad": "string",
    "territorialidad": "string",
    "itsm_servicenow": "string",
    "workorder_salesforce": "string",
    "clientes_afectados": "int",
    "tecnologia": "string",
    "cantidad_nodos": "int",
    "cantidad_arpones": "int",
    "cmts": "string",
    "olt": "string",
    "interfaz": "string",
    "cable_padre": "string",
    "cable_hijo": "string",
    "nodo_vip": "boolean",
    "impacto": "string",
    "urgencia": "string",
    "grupo_whatsapp": "string",
    "descripcion": "string",
    "resumen": "string",
    "tecnico_asignado": "string",
    "avances": "string",
    "adjuntos": "int",
    "existe_en_cacti": "boolean",
    "fuente_voltaje": "double",
    "fuente_amperaje": "double",
    "flag_en_bateria": "boolean",
    "nodos_sector_en_bateria": "int",
    "forma_resolucion": "string",
    "restablecio_autonomo": "boolean",
    "hora_caida": "timestamp_ntz",
    "hora_restablecimiento": "timestamp_ntz",
    "fuente_monitoreo": "string",
    "correlacion_grafica_monitoreo": "boolean",
    "delta_correlacion_min": "int",
    "falla_simultanea_nodo_arpon": "boolean",
    "solucion_aplicada": "string",
    "tiempo_resolucion_min": "int",
    "requiere_notificacion": "boolean",
    "accion_recomendada": "string",
}

_DERIVED_COLUMNS: Schema = {
    "elementos_afectados": "int",
    "pct_autorrestablecimiento_sector": "double",
    "n_fallas_sector": "int",
    "prioridad": "string",
    "motivo_notificacion": "string",
    "mensaje": "string",
}


def _build_ticket_schema(column_names: str) -> Schema:
    column_types = {**BRONZE, **_DERIVED_COLUMNS}
    return {name: column_types[name] for name in column_names.split()}


# A valid, closed ticket with its derived signals.
SILVER = _build_ticket_schema("""
    ticket region departamento ciudad territorialidad tecnologia cantidad_nodos cantidad_arpones
    elementos_afectados cmts olt interfaz cable_padre cable_hijo nodo_vip impacto urgencia
    clientes_afectados existe_en_cacti fuente_monitoreo fuente_voltaje fuente_amperaje
    flag_en_bateria nodos_sector_en_bateria correlacion_grafica_monitoreo delta_correlacion_min
    falla_simultanea_nodo_arpon restablecio_autonomo forma_resolucion solucion_aplicada hora_caida
    hora_restablecimiento tiempo_resolucion_min requiere_notificacion grupo_whatsapp
""")

# A ticket enriched with sector statistics and the recommended action.
GOLD = _build_ticket_schema("""
    ticket region ciudad tecnologia elementos_afectados cantidad_nodos cantidad_arpones nodo_vip
    impacto urgencia clientes_afectados existe_en_cacti fuente_monitoreo fuente_voltaje
    fuente_amperaje flag_en_bateria nodos_sector_en_bateria correlacion_grafica_monitoreo
    delta_correlacion_min falla_simultanea_nodo_arpon tiempo_resolucion_min requiere_notificacion
    cable_padre pct_autorrestablecimiento_sector n_fallas_sector forma_resolucion
    accion_recomendada
""")

# An alert queue entry.
ALERT = _build_ticket_schema("""
    ticket grupo_whatsapp prioridad accion_recomendada region ciudad tecnologia clientes_afectados
    impacto urgencia nodo_vip flag_en_bateria n_fallas_sector tiempo_resolucion_min
    motivo_notificacion mensaje
""")

# An audit record for one alert delivery attempt.
AUDIT: Schema = dict.fromkeys(
    ["ticket", "grupo", "prioridad", "status_envio", "error_msg", "ts_envio_utc"],
    "string",
)

# A row of a weekly export file, with all ticket fields as strings.
EXPORT: Schema = {
    "fila_id": "bigint",
    **dict.fromkeys(["archivo", *BRONZE, "canal_origen"], "string"),
}

# A CDC event: an insert (I), update (U) or delete (D) with the ticket's full after-image.
CHANGE: Schema = {
    "cambio_id": "bigint",
    "operacion": "string",
    "ts_cambio": "timestamp_ntz",
    **BRONZE,
}

# An outage detected by one of the monitoring systems.
ALARM: Schema = {
    "alarma_id": "bigint",
    "gi": "int",
    "cod_tecnologia": "int",
    "cabecera": "string",
    "interfaz": "string",
    "cable_padre": "string",
    "elementos": "int",
    "cod_impacto": "int",
    "cod_urgencia": "int",
    "descripcion": "string",
    "inicio": "timestamp_ntz",
    "duracion_min": "int",
    "recibido": "timestamp_ntz",
}

# A telemetry reading from a coax node's backup power supply.
READING: Schema = {
    "nodo_id": "bigint",
    "cable_padre": "string",
    "ts": "timestamp_ntz",
    "fuente_voltaje": "double",
    "fuente_amperaje": "double",
    "recibido": "timestamp_ntz",
}

# A pilot model's class probabilities and the analyst's decision.
PILOT_SCORE: Schema = {
    "puntaje_id": "bigint",
    "ticket": "string",
    "version_modelo": "int",
    "ts": "timestamp_ntz",
    "p_despachar": "double",
    "p_esperar": "double",
    "p_urgente": "double",
    "decision_analista": "string",
}

# A pending scoring request with its JSON body.
REQUEST: Schema = {
    "solicitud_id": "bigint",
    "recibido": "timestamp_ntz",
    "cuerpo": "string",
}

# A city served by the network.
CITY: Schema = dict.fromkeys(["ciudad", "departamento", "region"], "string")

# A chat group and its recipient id in the messaging service.
CHAT_GROUP: Schema = dict.fromkeys(["grupo_whatsapp", "destinatario_id"], "string")

# Gold columns used for profiling and as model features, in feature order.
NUMERIC_COLUMNS = (
    "elementos_afectados",
    "cantidad_nodos",
    "cantidad_arpones",
    "clientes_afectados",
    "fuente_voltaje",
    "fuente_amperaje",
    "nodos_sector_en_bateria",
    "delta_correlacion_min",
    "tiempo_resolucion_min",
    "pct_autorrestablecimiento_sector",
    "n_fallas_sector",
)
FLAG_COLUMNS = (
    "nodo_vip",
    "existe_en_cacti",
    "flag_en_bateria",
    "correlacion_grafica_monitoreo",
    "falla_simultanea_nodo_arpon",
    "requiere_notificacion",
)
CATEGORICAL_COLUMNS = (
    "region",
    "tecnologia",
    "impacto",
    "urgencia",
    "fuente_monitoreo",
)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
