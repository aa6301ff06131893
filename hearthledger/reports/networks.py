"""Reports that traverse the graph of relationships between people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.model.people import spouse_links
from hearthledger.operators.graphs import (
    connected_components,
    find_nearest_sources,
    relabel,
)
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage


def _as_edges(relationships: DataFrame) -> DataFrame:
    return relationships.selectExpr("emplid AS node", "emplid_related AS neighbour")


def household_link_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group people into connected components, treating spouse links as undirected edges.

    A group with more than one household key has been split by non-reciprocal or multiple links.
    """
    model = GivingModel.open(spark, source_dir, settings)
    people = model.people.selectExpr("emplid AS node", "household_id")
    known_nodes = model.sources["crm_personal_data"].selectExpr(
        "emplid AS node", "emplid AS label"
    )
    spouse_edges = relabel(
        _as_edges(spouse_links(model.sources["crm_relationships"], settings)),
        known_nodes,
    )
    component_members = people.join(
        connected_components(spouse_edges), "node", "left"
    ).selectExpr(
        "node AS emplid", "household_id", "coalesce(component, node) AS component"
    )
    measures = {
        "group_id": "min(emplid)",
        "group_size": "count(*)",
        "household_keys": "count(DISTINCT household_id)",
    }
    component_stats = component_members.groupBy("component").agg(
        *aliased_columns(**measures)
    )
    return skew_safe_join(component_members, component_stats, "component").select(
        "emplid", *measures
    )


def major_donor_connections(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each household's nearest major-donor household through active relationships of any type.

    Representatives can ask that household for an introduction.
    """
    model = GivingModel.open(spark, source_dir, settings)
    household_labels = stage(
        model.people.filter("household_id IS NOT NULL").selectExpr(
            "emplid AS node", "household_id AS label"
        )
    )
    household_edges = relabel(
        _as_edges(model.sources["crm_relationships"].filter("eff_status = 'A'")),
        household_labels,
    )
    major_donors = model.giver_classes.filter(
        "giving_level = 'Major' AND household_id IS NOT NULL"
    )
    nearest = find_nearest_sources(
        household_edges, major_donors.selectExpr("household_id AS node")
    )
    households = household_labels.selectExpr("label AS node").distinct()
    return households.join(nearest, "node", "left").toDF(
        "household_id", "hops", "nearest_major"
    )
