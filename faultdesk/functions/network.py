"""The two access network technologies and the keys that identify their components.

A *sector* is a parent cable (``cable_padre``). An *element* is a head-end and one of its
interfaces.
"""

from typing import NamedTuple


class Technology(NamedTuple):
    """An access network technology, with its ticket columns and monitoring system."""

    name: str
    alarm_code: int
    monitor: str
    head_end_column: str
    end_points_column: str


COAX = Technology("HFC", 1, "CACTI", "cmts", "cantidad_nodos")
FIBRE = Technology("GPON", 2, "ZABBIX", "olt", "cantidad_arpones")
TECHNOLOGIES = (COAX, FIBRE)

SECTOR_KEY = ("cable_padre",)
ELEMENT_KEY = ("cabecera", "interfaz")

HEAD_END = (
    f"IF(tecnologia = '{COAX.name}', {COAX.head_end_column}, {FIBRE.head_end_column})"
)
HAS_TECHNOLOGY = f"tecnologia IN ('{COAX.name}', '{FIBRE.name}')"
HAS_SECTOR = "cable_padre != ''"
HAS_ELEMENT = "cabecera != '' AND interfaz != ''"
