"""Entity resolution for stop records that refer to the same physical place, within or across agencies."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pandas_udf, struct

from timepoint.functions.shipping import register_module_by_value
from timepoint.keys import STOP_KEY
from timepoint.operators.proximity import cluster_positions
from timepoint.operators.stops import stop_directory
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)


def match_stops(stops: DataFrame, radius_metres: float = 100.0) -> DataFrame:
    """Cluster stops by transitively linking those with the same normalized name within ``radius_metres``.

    Each place is identified by its minimum stop key. Stops without a name or position form singleton clusters.
    """
    normalize_name_udf = pandas_udf(comparable_names, "string")
    directory = materialize(
        stop_directory(stops).select(
            *STOP_KEY,
            normalize_name_udf("stop_name").alias("name"),
            col("stop_lat").alias("lat"),
            col("stop_lon").alias("lon"),
        )
    )
    is_matchable = expr("coalesce(name, '') != '' AND lat IS NOT NULL")
    clustered = materialize(
        cluster_positions(directory.where(is_matchable), ["name"], radius_metres)
    )
    places = clustered.groupBy("name", "cluster").agg(
        F.min(struct(*STOP_KEY)).alias("least"), count("*").alias("place_size")
    )
    resolved_stops = clustered.join(places, ["name", "cluster"]).selectExpr(
        *STOP_KEY,
        "least.agency AS place_agency",
        "least.stop_id AS place_stop_id",
        "place_size",
    )
    unmatchable_stops = directory.where(~is_matchable).selectExpr(
        *STOP_KEY,
        "agency AS place_agency",
        "stop_id AS place_stop_id",
        "1L AS place_size",
    )
    return resolved_stops.unionByName(unmatchable_stops)


def comparable_names(names: pd.Series) -> pd.Series:
    """Normalize character width and case, and remove whitespace. Uses pandas because Spark lacks NFKC."""
    return names.str.normalize("NFKC").str.lower().str.replace(r"\s+", "", regex=True)
