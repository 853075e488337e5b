"""Route templates of made-up and of stored paths."""

import os

from weblens.operators.routes import route_templates
from weblens.plans import visits as P

# Invented routes: each template with paths that must fall into it.
ROUTES = {
    "/blog/{date}/{name}": [f"/blog/2024-02-{1 + i % 28:02d}/post-{chr(97 + i % 26)}{i}x" for i in range(900)],
    "/users/{name}/photos": [f"/users/member{chr(97 + i)}/photos" for i in range(26)],
    "/users/{name}/photos/{name}": [f"/users/member{chr(97 + i % 26)}/photos/pic{i}z" for i in range(400)],
    "/orders/{id}": [f"/orders/{i}" for i in range(5)],
    "/orders/{id}.json": ["/orders/17.json"],
    "/files/{id}": ["/files/0b54c1de-1f2e-4a3b-8c4d-5e6f708192a3", "/files/deadbeef0123"],
    "/archive/{date}": ["/archive/2024-02", "/archive/20240214"],
} | {f"/api/{name}": [f"/api/{name}"] for name in ("cart", "login", "facade", "v2", "health", "item")}


def test_ids_dates_and_names_collapse(spark):
    rows = [(path, 5) for paths in ROUTES.values() for path in paths] + [("/", 9), ("", 1), ("/users", 4), ("/orders", 4)]
    found = dict(map(tuple, route_templates(spark.createDataFrame(rows, "request string, hits long")).collect()))
    fixed = {path: path for path in ("/", "", "/users", "/orders")}
    wrong = {path: found[path] for template, paths in ROUTES.items() for path in paths if found[path] != template}
    assert not wrong and all(found[path] == path for path in fixed)


def test_every_request_counts_once(spark, data_root):
    for name in ("odd", "sf0.01"):
        folder = os.path.join(data_root, name)
        found = P.route_template_stats(spark, folder).collect()
        logs = spark.read.parquet(f"{folder}/request_log.parquet")
        assert sum(row.hits for row in found) == logs.count()
        templates = {row.template for row in found}
        assert "/api/cart" in templates and None in templates
        assert 1 < len(templates) < logs.select("request").distinct().count()
