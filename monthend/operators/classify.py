"""Order classification: division, business unit, reporting channel, port-city flag.

Each classifier is one ``CASE WHEN`` chain built from the rule tables, so it
stays a JVM expression inside whole-stage code generation.  A NULL input
makes its rule false and the chain falls through, as SQL ``CASE`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions import rules as R
from monthend.functions.text import ci_equals

PORT_CITY_NAME = "_port_city_name"


def port_city_names(locations: DataFrame, ids: Sequence[int] = R.PORT_CITY_LOCATION_IDS) -> DataFrame:
    """Distinct lowercased names of the port-city locations.

    Location ids are unique, so the result has at most ``len(ids)`` rows; it is
    safe to broadcast whatever the size of the order data.
    """
    return (
        locations.where(F.col("id").isin(list(ids)) & F.col("name").isNotNull())
        .select(F.lower("name").alias(PORT_CITY_NAME))
        .distinct()
    )


def with_port_city(df: DataFrame, locations: DataFrame, location_col: str = "location",
                   flag: str = "port_city") -> DataFrame:
    """Add boolean ``flag``: the row's location names a port-city location, ignoring case.

    An existence test: the names are distinct, so rows are never repeated or dropped.
    """
    names = F.broadcast(port_city_names(locations))
    joined = df.join(names, F.lower(F.col(location_col)) == F.col(PORT_CITY_NAME), "left")
    return joined.withColumn(flag, F.col(PORT_CITY_NAME).isNotNull()).drop(PORT_CITY_NAME)


def _rule_condition(rule: R.Rule, master: Column, service: Column, media: Column, port_city: Column) -> Column:
    parts = []
    if rule.master_category_ids:
        parts.append(master.isin(list(rule.master_category_ids)))
    if rule.service_category_ids:
        parts.append(service.isin(list(rule.service_category_ids)))
    if rule.media_equals is not None:
        parts.append(ci_equals(media, rule.media_equals))
    if rule.media_contains is not None:
        parts.append(F.lower(media).contains(rule.media_contains.lower()))
    if rule.port_city:
        parts.append(port_city)
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def division(master: Column, service: Column, media: Column, port_city: Column,
             rules: Sequence[R.Rule] = R.DIVISION_RULES, default: str = R.DIVISION_DEFAULT) -> Column:
    """Division label by the ordered division rules; first match wins."""
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, master, service, media, port_city)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(F.lit(default))


def business_unit(master: Column, units=R.BUSINESS_UNITS, default: str = R.BUSINESS_UNIT_DEFAULT) -> Column:
    """Business unit label of a master category; ``Others`` when no list holds it, NULL included."""
    expr = None
    for label, ids in units:
        cond = master.isin(list(ids))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def channel(portal: Column, media: Column) -> Column:
    """Reporting channel: ``sPro`` for resource-app portal with web media, ``Web`` for web portal
    with any known media except resource-app, otherwise the raw media (NULL included)."""
    return (
        F.when(ci_equals(portal, "resource-app") & ci_equals(media, "web"), F.lit(R.CHANNEL_SPRO))
        .when(ci_equals(portal, "web") & ~ci_equals(media, "resource-app"), F.lit(R.CHANNEL_WEB))
        .otherwise(media)
    )


def served_finance_eligible(closed_date: Column, master: Column, media: Column) -> Column:
    """The order may enter the served-order finance report of its closing month.

    Closed, in the served category list (never the excluded category), and a
    raw channel that is known and not an excluded one (ignoring case only).
    """
    excluded = [m.lower() for m in R.SERVED_FINANCE_EXCLUDED_MEDIA]
    return (
        closed_date.isNotNull()
        & master.isin(list(R.SERVED_FINANCE_CATEGORIES))
        & (master != F.lit(R.SERVED_FINANCE_EXCLUDED_CATEGORY))
        & media.isNotNull()
        & ~F.lower(media).isin(excluded)
    )
