"""Road network analysis of the listing: plaza spacing along highways, and the graph of towns and tolled sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.functions.text import extract_first_group, extract_first_match
from plazaflow.operators.graphs import find_shortest_paths, connected_components
from plazaflow.operators.joins import join_group_values, force_shuffle_join
from plazaflow.operators.ordering import Ordering
from plazaflow.plans.fees import get_car_fees, get_latest_fees
from plazaflow.sources.dataset import Dataset
from plazaflow.sources.scratch import materialize

# Listing formats for a highway (NH-12A), a kilometre mark (Km 12.400, km. 12+400) and a section (Town - Town).
HIGHWAY_PATTERN = "[0-9]+[A-Z]?"
KILOMETRE_MARK_PATTERN = r"(?i)km\.? *+([0-9]{1,5}(?:[.+][0-9]{1,3})?)"
TOWN_SEPARATOR = " - "

PAISE_PER_RUPEE = 100


def compute_plaza_spacing(listing: DataFrame) -> DataFrame:
    """Compute each plaza's kilometre mark on its highway and its distance from the previous plaza."""
    km_mark = extract_first_group(F.col("toll_plaza_location"), KILOMETRE_MARK_PATTERN)
    locations = listing.select(
        extract_first_match(F.col("nh_no"), HIGHWAY_PATTERN).alias("highway"),
        "toll_plaza_num",
        F.translate(km_mark, "+", ".").cast("decimal(8,3)").alias("km"),
    )
    plazas = (
        locations.groupBy("highway", "toll_plaza_num")
        .agg(F.min("km").alias("km"))
        .dropna()
    )
    with_previous = Ordering.fit(
        locations, ["highway"], ["km", "toll_plaza_num"]
    ).look_back(
        plazas,
        last={
            "previous_plaza_num": F.col("toll_plaza_num"),
            "previous_km": F.col("km"),
        },
    )
    return with_previous.withColumn(
        "gap_km", (F.col("km") - F.col("previous_km")).cast("decimal(8,3)")
    ).drop("previous_km")


def build_town_edges(listing: DataFrame) -> DataFrame:
    """Return the distinct edges between towns ``a`` and ``b`` (``a < b``), one per plaza on that section."""
    endpoints = F.split("section_stretch", TOWN_SEPARATOR)
    towns = [F.trim(F.get(endpoints, index)) for index in (0, 1)]
    return (
        listing.filter(F.array_size(endpoints) == 2)
        .select(
            F.least(*towns).alias("a"),
            F.greatest(*towns).alias("b"),
            F.col("toll_plaza_num").alias("plaza_num"),
        )
        .filter((F.col("a") != "") & (F.col("a") != F.col("b")))
        .distinct()
    )


def _with_node_degree(components: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = (
        edges.select("a", "b")
        .distinct()
        .select(F.explode(F.array("a", "b")).alias("node"))
    )
    return force_shuffle_join(components).join(
        endpoints.groupBy("node").agg(F.count("*").alias("neighbours")), "node"
    )


def find_road_networks(listing: DataFrame) -> DataFrame:
    """Assign each linked town to its network (connected component), named after the alphabetically first town."""
    edges = materialize(build_town_edges(listing))
    components = connected_components(edges)
    network_sizes = components.groupBy("component").agg(
        F.min("node").alias("network"), F.count("*").alias("network_towns")
    )
    plaza_counts = (
        edges.join(force_shuffle_join(components), F.col("a") == F.col("node"))
        .groupBy("component")
        .agg(F.countDistinct("plaza_num").alias("network_plazas"))
    )
    network_totals = network_sizes.join(force_shuffle_join(plaza_counts), "component")
    return join_group_values(
        _with_node_degree(components, edges),
        force_shuffle_join(network_totals),
        ["component"],
    ).select(
        F.col("node").alias("town"),
        "network",
        "neighbours",
        "network_towns",
        "network_plazas",
    )


def compute_min_tolls(listing: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute the minimum car toll to each town from the highest-degree town in its network.

    Each edge is weighted by its plaza's latest car fee; edges without a fee are excluded.
    """
    cost_paise = (F.min("fee") * PAISE_PER_RUPEE).cast("bigint").alias("cost")
    edge_fees = join_group_values(
        build_town_edges(listing),
        force_shuffle_join(get_latest_fees(get_car_fees(fees), ["plaza_num"])),
        ["plaza_num"],
    )
    edges = materialize(edge_fees.groupBy("a", "b").agg(cost_paise))
    components = connected_components(edges)
    highest_degree_node = F.min_by(
        "node", F.struct(-F.col("neighbours"), "node")
    ).alias("origin")
    origins = materialize(
        _with_node_degree(components, edges)
        .groupBy("component")
        .agg(highest_degree_node)
    )
    routes = find_shortest_paths(
        edges, origins.select(F.col("origin").alias("node")), components
    )
    return join_group_values(
        routes.join(force_shuffle_join(components), "node"),
        force_shuffle_join(origins),
        ["component"],
    ).select(
        F.col("node").alias("town"),
        "origin",
        (F.col("cost").cast("decimal(20,0)") / PAISE_PER_RUPEE)
        .cast("decimal(20,2)")
        .alias("least_toll"),
        F.col("hops").cast("int").alias("plazas_passed"),
    )


def highway_plaza_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order plazas along each highway by kilometre mark, and measure the gaps between them."""
    return compute_plaza_spacing(Dataset(spark, data_dir).listing.read())


def road_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towns into connected networks of tolled sections."""
    return find_road_networks(Dataset(spark, data_dir).listing.read())


def cheapest_toll_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum car toll from the hub of each road network to every town in it."""
    dataset = Dataset(spark, data_dir)
    return compute_min_tolls(dataset.listing.read(), dataset.fees.read())
