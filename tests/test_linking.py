"""Test graph and name-matching queries against brute force, and entity resolution on synthetic operator names."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from plazaflow.plans import companies
from plazaflow.plans.name_matching import name_match_suggestions
from plazaflow.plans.plazas import resolve_plaza_identities, plaza_identity_groups
from plazaflow.plans.roads import cheapest_toll_routes, road_networks
from plazaflow.sources import schemas
from tests import brute_force, site
from tests.helpers import assert_same_rows, make_df, read_table, to_sorted_tuples


def load_road_links(data_dir: str) -> list[tuple[str, str, int]]:
    edges = []
    for row in read_table(data_dir, "toll_summary"):
        towns = [town.strip(" ") for town in row["section_stretch"].split(" - ")]
        if len(towns) == 2 and all(towns) and towns[0] != towns[1]:
            edges.append((*towns, row["toll_plaza_num"]))
    return edges


def build_adjacency_map(edges) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for a, b, _ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def test_road_networks(spark, data_dir):
    edges = load_road_links(data_dir)
    neighbours = build_adjacency_map(edges)
    expected = [
        (
            town,
            min(component),
            len(neighbours[town]),
            len(component),
            len({plaza for a, _, plaza in edges if a in component}),
        )
        for town, component in brute_force.find_connected_components(
            (a, b) for a, b, _ in edges
        ).items()
    ]
    assert_same_rows(road_networks(spark, data_dir), expected)


def test_cheapest_toll_routes(spark, data_dir):
    fees, rows = {}, read_table(data_dir, "toll_fees")
    for row in sorted(
        rows, key=lambda row: (row["fetched_at"], row["page_id"], -row["row_index"])
    ):
        amount = (row["single_fee"] or "").replace(",", "")
        if row["vehicle_type"] == "Car" and re.fullmatch(
            r"[0-9]{1,9}(\.[0-9]{1,2})?", amount
        ):
            fees[row["plaza_num"]] = Decimal(amount)
    edges = [
        (a, b, fees[plaza])
        for a, b, plaza in load_road_links(data_dir)
        if plaza in fees
    ]
    neighbours = build_adjacency_map(edges)
    origins = {
        town: min(component, key=lambda node: (-len(neighbours[node]), node))
        for town, component in brute_force.find_connected_components(
            (a, b) for a, b, _ in edges
        ).items()
    }
    routes = brute_force.bellman_ford(edges, origins.values())
    assert_same_rows(
        cheapest_toll_routes(spark, data_dir),
        [(town, origins[town], *routes[town]) for town in origins],
    )


def test_plaza_identity_groups(spark, data_dir):
    rows = sorted(
        read_table(data_dir, "toll_revenue"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    )
    match_keys = {
        (row["plaza_num"], (row["plaza_name"], row["commercial_operation_data"]))
        for row in rows
    }
    edges = [
        (a, b)
        for a, key_a in match_keys
        for b, key_b in match_keys
        if a == b or (key_a == key_b and all(key_a))
    ]
    last_seen = {row["plaza_num"]: position for position, row in enumerate(rows)}
    expected = [
        (plaza_num, min(component), len(component), max(component, key=last_seen.get))
        for plaza_num, component in brute_force.find_connected_components(edges).items()
    ]
    assert_same_rows(plaza_identity_groups(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_identity_is_preserved_across_alternating_name_and_number_changes(spark):
    history = (
        site.revenue_row(
            n, 100 - n // 2, f"N{(n + 1) // 2}", commercial_operation_data="x"
        )
        for n in range(60)
    )
    assert to_sorted_tuples(
        resolve_plaza_identities(make_df(spark, schemas.REVENUE, history))
        .drop("plaza_num")
        .distinct()
    ) == [(71, 30, 71)]


def test_name_match_suggestions(spark, data_dir):
    listing_keys = {
        (row["toll_plaza_num"], row["toll_plaza_name"])
        for row in read_table(data_dir, "toll_summary")
    }
    revenue_keys = {
        (row["plaza_num"], row["plaza_name"])
        for row in read_table(data_dir, "toll_revenue")
    }
    expected = []
    for plaza_num, name in revenue_keys - listing_keys:
        candidates = sorted(
            (listed_num != plaza_num, distance, listed_num, listed_name)
            for listed_num, listed_name in listing_keys
            if listed_name is not None
            and (
                distance := brute_force.bounded_edit_distance(
                    name.lower(), listed_name.lower()
                )
            )
            is not None
        )
        _, distance, *best_match = candidates[0] if candidates else [None] * 4
        expected.append((plaza_num, name, len(candidates), *best_match, distance))
    assert_same_rows(name_match_suggestions(spark, data_dir), expected)


def make_operator_revenue_df(spark, names: list[str | None]):
    rows = (site.revenue_row(n, n, concessionaire=name) for n, name in enumerate(names))
    return make_df(
        spark,
        schemas.REVENUE,
        (row | {"cumulative_toll_revenue_cr": "10"} for row in rows),
    )


def test_groups_name_variants_without_merging_similarly_named_companies(spark):
    name_variants = {
        "Velmor Tollways Ltd.": [
            "M/s Velmor Tollways Ltd.",
            "M/S. VELMOR  TOLLWAYS LTD",
            "Vélmor Toll-ways (P) Ltd.",
            "Velmor Tollways Private Limited",
            'Velmor Tollways & "Kir" <JV>',
            "Velmor Tollways Ltd. jointly with Ard Ltd., Bel Ltd.",
        ],
        "Felmor Tollways Ltd.": [],
        "Velmor Holdings Ltd.": [],
        "Osk & Sons Ltd.": ["Osk and Sons", "OSK &amp; SONS LIMITED"],
    }
    expected = {
        name: company
        for company, aliases in name_variants.items()
        for name in [company, *aliases]
    } | {"-": None}
    resolved_df = companies.get_lead_companies(
        make_operator_revenue_df(spark, [*expected, *name_variants, None])
    )
    assert to_sorted_tuples(
        resolved_df.select("concessionaire", "company_name")
    ) == to_sorted_tuples(expected.items())
    assert to_sorted_tuples(
        resolved_df.filter("is_joint_venture").select("partners")
    ) == [("Ard Ltd. | Bel Ltd.",), ("Kir",)]


def test_joint_ventures_are_split_only_at_company_name_boundaries(spark):
    expected = {
        "Osk & Sons Ltd.": ("Osk & Sons Ltd.", None),
        "Tir and Lo Roads": ("Tir and Lo Roads", None),
        "Osk & Sons Ltd. jointly with Bel Ltd.": ("Osk & Sons Ltd.", "Bel Ltd."),
        "Bel Ltd. in association with Nim & Ra": ("Bel Ltd.", "Nim & Ra"),
        "Velmor Tollways Ltd., Orvessa": ("Velmor Tollways Ltd.", None),
        "Velmor Tollways Ltd. - Package II": ("Velmor Tollways Ltd.", None),
        "Bel Ltd. & Osk & Sons Ltd., Orvessa": ("Bel Ltd.", "Osk & Sons Ltd."),
        "Tir and Lo Roads & Kir (JV)": ("Tir and Lo Roads", "Kir"),
        "Kir - Tir and Lo Roads JV - Package II": ("Kir", "Tir and Lo Roads"),
        "Kir & Tir and Lo Roads JV": ("Kir", "Tir and Lo Roads"),
        "Consortium of Kir, Umo & Brothers": ("Kir", "Umo & Brothers"),
    }
    resolved = companies.get_lead_companies(
        make_operator_revenue_df(spark, list(expected))
    ).collect()
    assert {
        row.concessionaire: (row.company_name, row.partners) for row in resolved
    } == expected


def test_holdings_credit_all_joint_venture_members_without_double_counting_revenue(
    spark,
):
    names = [
        "Ard Ltd.",
        "Ard Ltd.",
        "ARD LIMITED",
        "Ard Ltd. jointly with Bel Ltd., M/s Bel Ltd.",
        "Bel Ltd.",
        None,
    ]
    assert to_sorted_tuples(
        companies.aggregate_holdings(make_operator_revenue_df(spark, names)).drop(
            "company_key"
        )
    ) == [
        ("Ard Ltd.", 3, 1, 0, 40, 0.8),
        ("Bel Ltd.", 1, 0, 1, 10, 0.2),
    ]


def test_every_operator_name_is_resolved_exactly_once(spark, data_dir):
    names = {row["concessionaire"] for row in read_table(data_dir, "toll_revenue")} - {
        None
    }
    resolved = companies.operator_name_resolution(spark, data_dir).collect()
    assert sorted(row.concessionaire for row in resolved) == sorted(names)
    assert len({row.company_key for row in resolved}) < len(names)
