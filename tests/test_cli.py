"""End-to-end CLI tests, from landing file ingestion to audited alerts."""

import re
from pathlib import Path

import pytest

from faultdesk.cli import main
from faultdesk.plans.alerting import get_audit_log
from faultdesk.queries.crosscheck import load_sql
from faultdesk.queries.index import get_all_queries
from faultdesk.sources.feeds import TICKETS
from faultdesk.sources.landing import write_landing_csv
from faultdesk.streaming.monitoring import get_power_cuts_table
from tests.builders import make_change, ticket, write_source_tables
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(lake, capsys):
    """Provide a CLI runner for the test lakehouse that returns stdout with spaces removed."""
    name_options = [
        f"--{field.replace('_', '-')}={name}"
        for field, name in lake.names._asdict().items()
    ]

    def run_command(*args):
        main([*map(str, args), "--root", lake.root, *name_options])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_commands_end_to_end(lake, run, tmp_path):
    data_dir = write_source_tables(
        tmp_path / "data",
        tickets_noc=[
            ticket("first", requiere_notificacion=True),
            ticket("second", end=None),
        ],
        ticket_changes=[
            make_change(1, "U", ticket("second", requiere_notificacion=True))
        ],
    )
    landing_dir = tmp_path / "landing"
    assert "|gold|1|" in run(
        "refresh", "--landing", landing_dir, "--export", TICKETS.path(data_dir)
    )
    assert "|tiempos_incoherentes|1|" in run("quarantine")
    assert "|bronze|2|" in run(
        "refresh", "--landing", landing_dir, "--strict", "--mergeable"
    )
    assert "|gold|2|" in run("merge", "--data", data_dir, "--mergeable")
    assert "|Totaltickets|2|" in run("dashboard")
    assert "|simulado|2|" in run("send", "--simulate")
    run("stream-alerts")
    assert get_audit_log(lake).read().count() == 2


def test_stream_commands_process_available_data_and_terminate(
    spark, lake, run, sample_dir, tmp_path
):
    write_landing_csv(TICKETS.read(spark, sample_dir), str(tmp_path / "landing"))
    run("stream-landing", "--landing", tmp_path / "landing")
    run("stream-operations", "--data", sample_dir)
    assert lake.silver.read().count() == len(
        run_sql(load_sql("silver_tickets"), sample_dir)[1]
    )
    expected_power_cuts = run_sql(load_sql("stream_power_cuts"), sample_dir)[1]
    assert_same_rows(get_power_cuts_table(lake).read().collect(), expected_power_cuts)


def test_runs_query_by_name(spark, sample_dir, capsys):
    main(["query", "kpi_action_distribution", "--data", sample_dir])
    assert "TECNICO_URGENTE" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        get_all_queries()
    )


def test_send_requires_explicit_channel(run):
    with pytest.raises(SystemExit):
        run("send")
