"""Jobs that write: what they leave behind, and what a second run adds."""

from __future__ import annotations

from carestar.operators import dimensions
from carestar.plans import extract_jobs, load_jobs
from carestar.schemas import RAW_COLUMNS
from carestar.sources.tables import read_table


def test_upserts_append_only_new_members(spark, sf001, monkeypatch):
    paths = []
    own_copy = extract_jobs._own_copy
    monkeypatch.setattr(extract_jobs, "_own_copy", lambda *args: paths.append(own_copy(*args)) or paths[-1])
    for job, table in ((extract_jobs.facility_upsert, "stored_facilities"), (extract_jobs.care_type_upsert, "stored_care_types")):
        stored, found = read_table(spark, sf001, table).collect(), job(spark, sf001).collect()
        assert len(found) > len(stored) and set(stored) <= set(found)
        assert sorted(spark.read.parquet(paths[-1]).collect(), key=str) == sorted(found, key=str)
    again = dimensions.append_members(spark, paths[-1], dimensions.missing_care_types)
    assert again.count() == len(found)


def test_quarantined_lines_are_written_with_raw_columns(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(extract_jobs, "new_work_dir", lambda *_: str(tmp_path / "quarantine"))
    found = extract_jobs.quarantine_rows(spark, sf001)
    written = spark.read.parquet(str(tmp_path / "quarantine"))
    assert written.columns == ["file_name", "line_no", *RAW_COLUMNS, "reason"]
    assert written.count() == found.count() > 0


def test_compacted_runs_agree_with_file_history(spark, sf001):
    runs = {}
    for r in extract_jobs.file_history(spark, sf001).collect():
        if r.run_id is not None and r.lines:
            lines, quantity = runs.get(r.run_id, (0, 0))
            runs[r.run_id] = lines + r.lines, quantity + r.quantity
    found = {}
    for r in load_jobs.store_compaction(spark, sf001).collect():
        visits, quantity = found.get(r.run_id, (0, 0))
        found[r.run_id] = visits + r.visits, quantity + r.quantity
    assert found == runs
