"""Tests for non-default job parameters: scopes, time ranges, requests and command-line options."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from coldaisle import Estate, Scope, TimeRange, cli
from coldaisle.catalog import discover_jobs, register_views
from coldaisle.plans.network import SiteLayout
from coldaisle.questions.entities import ENTITY_SPECS, InvalidRequest
from coldaisle.questions.listings import entity_listing
from coldaisle.questions.requests import (
    AggregateRequest,
    Filter,
    ListRequest,
    Metric,
    semantic_list,
)
from coldaisle.reports.applications import application_kpis
from coldaisle.reports.kubernetes import cluster_report
from coldaisle.reports.navigation import scope_options, search_inventory
from coldaisle.reports.network import backbone_graph, backbone_links, server_attachments
from coldaisle.reports.sites import facility_report, site_utilization_kpis
from coldaisle.telemetry.coverage import telemetry_coverage
from coldaisle.telemetry.fleet import fleet_metric_series
from coldaisle.topology.edges import fabric_edges
from tests.builders import DataFolder, at
from tests.odd_estate import populate_edge_cases
from tests.support import get_executed_plan, rows_of, collect_values


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> str:
    return populate_edge_cases(DataFolder(tmp_path_factory.mktemp("odd")))


def test_scope_filters_both_rows_and_totals(spark, odd):
    kpis_df = site_utilization_kpis(
        spark, odd, Scope(site_key="hub-0", rack_key="relay", server_key="All")
    )
    assert collect_values(kpis_df, "site_key", "racks", "servers", "vms") == [
        ("All", 2, 2, 2),
        ("hub-0", 2, 2, 2),
    ]
    assert collect_values(
        facility_report(spark, odd, Scope(site_key="far")), "site_key", "dci_links"
    ) == [("All", 2), ("far", 2)]
    applications_df = application_kpis(spark, odd, Scope(site_key="bare"))
    assert collect_values(
        applications_df, "site_key", "applications", "business_services"
    ) == [("All", 2, 2), ("bare", 2, 2)]


def test_namespace_scope_does_not_filter_nodes(spark, odd):
    report_df = cluster_report(spark, odd, Scope(cluster_key="c1", namespace="other"))
    assert collect_values(report_df, "cluster_key", "nodes", "namespaces", "pods") == [
        ("All", 4, 0, 0),
        ("c1", 4, 0, 0),
    ]


def test_connectivity_scope_matches_server_by_name_and_circuit_by_either_endpoint(
    spark, odd
):
    assert collect_values(
        server_attachments(spark, odd, Scope(server_key="metal.example")), "server_key"
    ) == ["metal"]
    assert collect_values(
        backbone_links(spark, odd, Scope(site_key="hub")), "link_key"
    ) == ["far:hub", "hub-0:hub:a", "hub:hub-0:b"]


def test_backbone_graph_includes_only_circuits_between_selected_sites(spark, odd):
    assert collect_values(
        backbone_graph(spark, odd, ["hub", "far"]), "element_key"
    ) == ["far", "far:hub", "hub"]


def test_scope_options_are_filtered_only_by_ancestor_levels(spark, odd):
    options = collect_values(
        scope_options(spark, odd, Scope("hub-0", "relay", "metal")),
        "scope_level",
        "option_key",
    )
    assert {("site", "far"), ("server", "host"), ("namespace", "main")} <= set(options)
    assert "vm" not in dict(options)


def test_time_range_is_inclusive_and_scope_filter_is_pushed_down(spark, odd):
    series_df = fleet_metric_series(
        spark, odd, Scope(server_key="host"), TimeRange.last(timedelta(minutes=10))
    )
    assert collect_values(series_df, "observed_at") == [
        at(minutes=-10),
        at(minutes=-5),
        at(),
    ]
    assert "EqualTo(server_key,host)" in get_executed_plan(series_df)
    with pytest.raises(ValueError):
        TimeRange(at(), at(days=-1))


def test_watch_list_and_layout_override_defaults(spark, odd):
    assert collect_values(
        telemetry_coverage(spark, odd, watch_list=["host", "loose"]),
        "server_key",
        "vms_reporting",
    ) == [("host", 1)]
    router_edges_df = fabric_edges(
        spark, odd, SiteLayout(router_01="-core-rtr-02")
    ).where("source_type = 'router'")
    assert collect_values(router_edges_df, "source_key") == ["hub-0-core-rtr-02"]


@pytest.mark.parametrize(
    "term, found", [("ME%L", ["metal"]), ('" \\', ["far"]), ("' OR ''='", [])]
)
def test_search_terms(spark, odd, term, found):
    assert collect_values(search_inventory(spark, odd, term), "entity_key") == found


def test_search_rejects_terms_shorter_than_two_characters(spark, odd):
    with pytest.raises(ValueError):
        search_inventory(spark, odd, " a\n")


@pytest.mark.parametrize(
    "test, expected",
    [
        (Filter("vm_count", "eq", 2), ["host"]),
        (Filter("manufacturer", "ne", " "), ["host"]),
        (Filter("server_key", "gt", "idle"), ["metal"]),
        (Filter("server_key", "gte", "idle"), ["idle", "metal"]),
        (Filter("last_seen_at", "lt", at()), ["gone"]),
        (Filter("open_alerts", "lte", 0), ["gone", "idle", "metal"]),
        (Filter("status", "in", "failed"), ["metal"]),
        (Filter("cpu_utilization_percent", "contains", 101), ["host"]),
    ],
    ids=lambda value: getattr(value, "operator", ""),
)
def test_filter_operators(spark, odd, test, expected):
    assert (
        collect_values(
            semantic_list(spark, odd, ListRequest(entity="servers", filters=[test])),
            "server_key",
        )
        == expected
    )


def test_requests_apply_defaults_and_scan_only_required_tables(spark, data_dir):
    estate = Estate(spark, data_dir)
    page_df = ListRequest(entity="servers").answer(estate)
    assert page_df.columns[1:-1] == ENTITY_SPECS["servers"].fields[:8]
    assert collect_values(page_df, "may_be_truncated") == [True] * 25
    assert not any(
        table in get_executed_plan(page_df)
        for table in ("server_metrics", "alerts", "virtual_machines")
    )
    total_df = AggregateRequest(entity="alerts", limit=0).answer(estate)
    assert collect_values(total_df, "metric", "value") == [
        ("count", estate.alerts.count())
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: ListRequest(entity="passwords"),
        lambda: ListRequest(entity="servers", fields=["serial_number"]),
        lambda: ListRequest(
            entity="servers", filters=[Filter("1=1 OR status", "eq", "")]
        ),
        lambda: ListRequest(entity="servers", fields=["hostname"], order_by="status"),
        lambda: AggregateRequest(
            entity="servers", group_by=["status"], order_by="hostname"
        ),
        lambda: AggregateRequest(
            entity="servers", metrics=[Metric("max", "attributes")]
        ),
        lambda: Filter("status", "like", "a"),
        lambda: Filter("status", "in", []),
        lambda: Metric("sum"),
        lambda: Metric("median", "ram_bytes"),
    ],
)
def test_requests_outside_allow_list_are_rejected(make):
    with pytest.raises(InvalidRequest):
        make()


# Expected sort order per listing: (priority field, its values that sort first, remaining sort fields).
UNHEALTHY = ("health_status", ["critical", "warning"])
LISTING_ORDERS = {
    "data_centers": (*UNHEALTHY, "name site_key"),
    "racks": (*UNHEALTHY, "site_name name rack_id"),
    "servers": (*UNHEALTHY, "hostname server_key"),
    "virtual_machines": (*UNHEALTHY, "name vm_key"),
    "kubernetes_pods": (
        "phase",
        [],
        "site_name cluster_name namespace workload_name pod_name pod_uid",
    ),
    "applications": (
        "criticality",
        ["critical", "high"],
        "application_name application_key site_key service_key",
    ),
    "alerts": ("severity", ["critical", "warning"], "opened_at alert_key"),
    "server_connectivity": (
        "connection_status",
        ["down", "degraded"],
        "site_name server_name server_key interface_name",
    ),
    "connectivity_paths": (
        "path_status",
        ["at_risk"],
        "site_name server_name pod_name pod_uid application_key",
    ),
    "dci_connectivity": (
        "status",
        [],
        "source_site_name target_site_name provider link_key",
    ),
}


@pytest.fixture(scope="module")
def listings(ahead_of_time, spark, odd, data_dir):
    def collect_scoped_and_unscoped(entity: str) -> tuple[list[dict], list[dict]]:
        scoped_df = entity_listing(
            spark, odd, entity, Scope(site_key="hub-0"), limit=50
        )
        return rows_of(scoped_df), rows_of(entity_listing(spark, data_dir, entity))

    return ahead_of_time(collect_scoped_and_unscoped)


@pytest.mark.parametrize("case", ENTITY_SPECS)
def test_every_entity_can_be_listed(case, listings):
    rows, _ = listings[case].result()
    assert list(rows[0]) == ["list_position", *ENTITY_SPECS[case].fields]
    assert sorted(row["list_position"] for row in rows) == list(range(1, len(rows) + 1))
    assert {row.get("site_key", "hub-0") for row in rows} == {"hub-0"}


@pytest.mark.parametrize("case", ENTITY_SPECS)
def test_listings_sort_by_severity_with_newest_alerts_first_and_nulls_last(
    case, listings
):
    priority_field, priority_values, sort_fields = LISTING_ORDERS[case]

    def get_sort_key(row: dict) -> list:
        values = (
            -row[name].timestamp() if name == "opened_at" else row[name]
            for name in sort_fields.split()
        )
        return [
            [*priority_values, row[priority_field]].index(row[priority_field]),
            *((value is None, value) for value in values),
        ]

    sort_keys = [
        get_sort_key(row)
        for row in sorted(
            listings[case].result()[1], key=lambda row: row["list_position"]
        )
    ]
    assert sort_keys == sorted(sort_keys) != sort_keys[::-1]


def test_views_can_be_queried_in_sql(spark, odd):
    assert "site_view" in register_views(Estate(spark, odd))
    assert (
        spark.sql("SELECT open_alerts FROM site_view WHERE site_key = 'hub-0'")
        .first()
        .open_alerts
        == 6
    )


def test_documented_jobs_match_discovered_jobs():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(discover_jobs())


def test_cli_passes_options_to_job(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    request = {
        "entity": "servers",
        "fields": ["server_key"],
        "filters": [{"field": "vm_count", "operator": "in", "value": [2]}],
    }
    cli.main(
        [
            "semantic_list",
            "--data-dir",
            odd,
            "--request",
            json.dumps(request),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_values(spark.read.parquet(str(tmp_path / "out")), "server_key") == [
        "host"
    ]

    period = json.dumps({"start": "2025-03-31T00:00Z", "end": "2025-04-01T00:00Z"})
    options = cli.build_parser().parse_args(
        ["sample_gaps", "--data-dir", odd, "--period", period, "--slot-width", "60"]
    )
    assert (options.period, options.slot_width) == (
        TimeRange.last(timedelta(days=1)),
        timedelta(minutes=1),
    )
    with pytest.raises(SystemExit):
        cli.main(["site_overview", "--data-dir", odd, "--scope", '{"planet": "Mars"}'])
