"""Ingest jobs against reference SQL over the shared tables."""

import pytest

from tests.compare import same_rows
from weblens.plans import ingest as P

NAMES = [
    "scan_log_lines", "filter_text_files", "classify_lines", "extract_field_layouts", "attach_field_layout",
    "map_log_fields", "merge_date_time", "conform_log_schema", "assign_row_ids", "ingest_w3c_logs",
    "ingest_manifest", "quarantine_rejected_lines", "layout_inventory",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    same_rows(getattr(P, name)(spark, sf_mid), sf_mid, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    same_rows(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


WRITING = [
    ("weblens.plans.ingest", "scan_log_table"),
    ("weblens.plans.storage", "replace_log_table"),
    ("weblens.plans.storage", "daily_partition_upsert"),
    ("weblens.plans.storage", "merge_rollup_increment"),
    ("weblens.plans.storage", "replay_uploads_after_restart"),
    ("weblens.plans.streams", "stream_minute_rollup"),
    ("weblens.plans.streams", "stream_ingest_log_lines"),
]


@pytest.mark.parametrize("module,name", WRITING, ids=[w[1] for w in WRITING])
def test_writing_jobs_match_sql(spark, sf_mid, module, name):
    import importlib

    mod = importlib.import_module(module)
    same_rows(getattr(mod, name)(spark, sf_mid), sf_mid, getattr(mod, name.upper() + "_SQL"))
