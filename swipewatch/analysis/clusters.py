"""Cluster location alarms into linked cards and geographic hotspots using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div
from swipewatch.functions.times import utc_date
from swipewatch.operators.components import connected_components
from swipewatch.operators.sequences import (
    WindowFrame,
    Sequences,
    running_count,
    running_min,
)
from swipewatch.schemas import IMPOSSIBLE_TRAVEL, UNUSUAL_LOCATION
from swipewatch.sources.folders import checkpoint_dataframe

# (north, east) offsets to four of a cell's eight neighbours; edges are undirected, so the rest follow by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_linked_cards(history: DataFrame, cells_per_degree: int = 128) -> DataFrame:
    """Group cards that are transitively linked by location alarms in the same grid cell on the same day."""
    link_keys = {
        "lat_spot": F.floor(F.col("lat") * cells_per_degree),
        "lon_spot": F.floor(F.col("lon") * cells_per_degree),
        "day": F.col("day"),
    }
    card_cells = checkpoint_dataframe(
        _get_valid_location_alarms(history)
        .withColumns(link_keys)
        .select(*link_keys, "card_id")
        .distinct()
    )
    # Linking each card to the minimum card ID of its cell and day gives the same components as linking all pairs.
    edges = Sequences.of(card_cells, list(link_keys), ["card_id"]).running(
        other=running_min(F.col("card_id"))
    )
    components = connected_components(
        edges.rows.select(F.col("card_id").alias("node"), "other")
    )
    groups = Sequences.of(components, ["component"], ["node"]).running(
        group_size=running_count(extent=WindowFrame.WHOLE)
    )
    return groups.rows.select(
        F.col("node").alias("card_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )


def find_hotspots(
    history: DataFrame, cells_per_degree: int = 8, min_cards: int = 3
) -> DataFrame:
    """Find areas of adjacent grid cells that each have location alarms from at least ``min_cards`` cards.

    Each area is identified by the coordinates of its lowest-numbered cell.
    """
    grid_width = 360 * cells_per_degree

    def to_cell_id(row: Column, column: Column) -> Column:
        """Return the row-major cell ID. Columns start at longitude -180 and wrap at the antimeridian."""
        return row * grid_width + F.pmod(column, F.lit(grid_width))

    row, column = (F.floor(F.col(axis) * cells_per_degree) for axis in ("lat", "lon"))
    alarm_counts = checkpoint_dataframe(
        _get_valid_location_alarms(history)
        .groupBy(to_cell_id(row, column + grid_width // 2).alias("node"), "card_id")
        .count()
    )
    dense_cells = (
        alarm_counts.groupBy("node")
        .agg(F.count("*").alias("cards"))
        .filter(F.col("cards") >= min_cards)
        .select("node")
    )

    node, area = F.col("node"), F.col("area")
    neighbours = F.array(
        *(
            to_cell_id(floor_div(node, grid_width) + north, node + east)
            for north, east in _NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.withColumn("other", F.explode(neighbours)).join(
        dense_cells.select(node.alias("other")), "other"
    )
    areas = dense_cells.join(connected_components(edges), "node", "left").select(
        node, F.coalesce("component", node).alias("area")
    )
    hotspot_counts = (
        Sequences.of(alarm_counts, ["node"], ["card_id"])
        .attach(areas)
        .rows.filter(area.isNotNull())
    )
    return hotspot_counts.groupBy(
        floor_div(area, grid_width).alias("lat_cell"),
        (F.pmod(area, F.lit(grid_width)) - grid_width // 2).alias("lon_cell"),
    ).agg(
        F.count_distinct(node).alias("cell_count"),
        F.sum("count").alias("alarm_count"),
        F.count_distinct("card_id").alias("card_count"),
    )


def _get_valid_location_alarms(history: DataFrame) -> DataFrame:
    """Return the card, day and coordinates of location alarms where all are non-null and coordinates are in range."""
    is_location_alarm = F.col("alarm_type").isin(IMPOSSIBLE_TRAVEL, UNUSUAL_LOCATION)
    alarms = history.filter(is_location_alarm).dropna(subset=["card_id", "ts"])
    locations = alarms.select(
        "card_id", utc_date("ts").alias("day"), "details.current_location.*"
    )
    return locations.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
