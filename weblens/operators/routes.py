"""Route templates found in the traffic: paths that differ only in ids, dates or names become one.

Ids and dates are known by their form. Names are known by their surroundings: a
route's own words recur below many parents, while names are many, occur below
one parent only, and none of them draws much of its traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.time import time_bucket
from weblens.staging import stage

# Own words below one parent from which on they count as names, and the largest share of its hits that a name has.
LEAST_NAMES, LARGEST_SHARE = 20, 0.1

# Forms of a path segment, up to its end or file extension, and what they stand for.
FORMS = (
    (r"^(19|20)[0-9]{2}-?(0[1-9]|1[0-2])(-?(0[1-9]|[12][0-9]|3[01]))(?=\.|$)", "{date}"),
    (r"^(19|20)[0-9]{2}-(0[1-9]|1[0-2])(?=\.|$)", "{date}"),
    (r"^[0-9]+(?=\.|$)", "{id}"),
    (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?=\.|$)", "{id}"),
    (r"^(?=[a-fA-F]*[0-9])[0-9a-fA-F]{12,}(?=\.|$)", "{id}"),
)


def known_form(segment: Column) -> Column:
    """A path segment with an id or date at its start replaced; a file extension stays."""
    for pattern, mark in FORMS:
        segment = F.regexp_replace(segment, pattern, mark)
    return segment


def route_templates(paths: DataFrame) -> DataFrame:
    """``request, template`` for each row of ``paths`` (distinct ``request``, not null, with their ``hits``).

    Every turn settles names one level further down, below names found before,
    and the search ends with the first turn that finds none.
    """
    routes = stage(paths.select("request", "hits", F.transform(F.split("request", "/"), known_form).alias("parts")), "routes")
    while True:
        each = routes.select("request", "hits", "parts", F.posexplode("parts").alias("place", "part"))
        each = each.select("request", "hits", "place", "part", F.array_join(F.slice("parts", F.lit(1), F.col("place")), "/").alias("parent"))
        words = each.where("place > 0").groupBy("parent", "part").agg(F.sum("hits").alias("hits"))
        parents = words.groupBy("parent").agg(F.sum("hits").alias("all_hits"))
        own = words.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.first("parent").alias("parent"), F.first("hits").alias("hits"))
        rare = own.where("n = 1 AND part != '' AND part NOT LIKE '{%'").join(parents, "parent")
        rare = rare.where(F.col("hits") <= LARGEST_SHARE * F.col("all_hits")).select("parent", "part")
        crowded = rare.groupBy("parent").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_NAMES)
        names = stage(rare.join(crowded, "parent").select("parent", "part", F.lit("{name}").alias("name")), "names")
        if names.isEmpty():
            return routes.select("request", F.array_join("parts", "/").alias("template"))
        settled = each.join(names, ["parent", "part"], "left").groupBy("request").agg(
            F.first("hits").alias("hits"), F.sort_array(F.collect_list(F.struct("place", F.coalesce("name", "part").alias("part")))).alias("parts")
        )
        routes = stage(settled.select("request", "hits", F.col("parts.part").alias("parts")), "routes")


def route_template_stats(logs: DataFrame) -> DataFrame:
    """``month, template, paths, hits, duration, example`` per month and route template.

    ``paths`` counts the distinct paths behind a template and ``example`` is the
    first of them. Requests without a path have a NULL template.
    """
    months = logs.groupBy(time_bucket("ts", "month").alias("month"), "request").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("duration").alias("total"), F.count("duration").alias("timed")
    )
    months = stage(months, "path_months")
    paths = months.where("request IS NOT NULL").groupBy("request").agg(F.sum("hits").alias("hits"))
    return months.join(route_templates(paths), "request", "left").groupBy("month", "template").agg(
        F.count("request").alias("paths"),
        F.sum("hits").alias("hits"),
        F.when(F.sum("timed") > 0, F.sum("total") / F.sum("timed")).alias("duration"),
        F.min("request").alias("example"),
    )
