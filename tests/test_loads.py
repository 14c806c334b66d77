import json

import pytest
from provider_atlas.plans import loads
from provider_atlas.plans.loads import RowCounts
from tests import samples
from tests.samples import LOOKUPS, npi
from tests.support import assert_rows


def test_census_load_is_idempotent_per_run_id(warehouse, tmp_path):
    rows = [["Test County", "12345", "47", "001"], ["Other County", "", "47", "003"]]
    (tmp_path / "response-7.json").write_text(
        json.dumps([samples.CENSUS_HEADER, *rows])
    )
    # Simulate an HTML error page returned instead of a JSON response.
    (tmp_path / "8.json").write_text("<html>busy</html>")
    for run_id in ("monday", "monday", "tuesday"):
        if run_id == "tuesday":
            (tmp_path / "8.json").write_bytes(b"")
        assert loads.load_census(warehouse, str(tmp_path), run_id=run_id) == RowCounts(
            1, 1
        )
    population_df = warehouse.county_population.read().drop("created_at", "updated_at")
    assert_rows(population_df, [(7, "Test County", 12345, "47", "001")] * 2)
    for run_id, reason in [("monday", "not_a_json_matrix"), ("tuesday", "empty_body")]:
        quarantined_df = warehouse.quarantine(f"census_responses/{run_id}").read()
        assert_rows(quarantined_df.select("payload_id", "reason"), [(8, reason)])
