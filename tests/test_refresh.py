"""Persisted refresh: reruns change nothing and ledgers gain nothing."""

from sponsorscope.plans import jobs, refresh
from sponsorscope.plans.warehouse import warehouse_for


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_rerun_is_idempotent(spark, sf0001):
    first = _sorted(jobs.quarterly_refresh(spark, sf0001))
    root = warehouse_for(spark, sf0001)
    ledgers = {n: spark.read.parquet(f"{root}/ledgers/{n}").count() for n in ("employer_matches", "geo_review")}
    second = _sorted(jobs.quarterly_refresh(spark, sf0001))
    assert first == second
    assert {n: spark.read.parquet(f"{root}/ledgers/{n}").count() for n in ledgers} == ledgers
    assert first == _sorted(jobs.personal_top_targets(spark, sf0001))


def test_incremental_equals_full(spark, sf0001):
    units = jobs.incremental_refresh(spark, sf0001)
    assert units.count() > 0
    root = warehouse_for(spark, sf0001)
    scored = spark.read.parquet(f"{root}/marts/mart_scored")
    assert _sorted(scored) == _sorted(jobs.score_mart(spark, sf0001))


def test_views_written_with_stamp(spark, sf0001):
    counts = {r["view"]: r["rows"] for r in jobs.publish_views(spark, sf0001).collect()}
    assert len(counts) == 9
    root = warehouse_for(spark, sf0001)
    view = spark.read.parquet(f"{root}/views/personal_top_targets/parquet")
    assert {r[0] for r in view.select("generated_at").distinct().collect()} <= {refresh.generation_stamp(refresh.DEFAULT)}
    empty = spark.read.option("header", True).csv(f"{root}/views/green_card_friendly_employers/csv")
    assert counts["green_card_friendly_employers"] == 0 and empty.count() == 0


def test_missing_optional_sources_act_as_empty(spark, sf0001, tmp_path):
    import os

    for name in os.listdir(sf0001):
        if name not in ("uscis_petitions.parquet", "market_wages.parquet"):
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    mart = jobs.build_mart_fact(spark, str(tmp_path))
    rows = mart.collect()
    assert rows and all(r["uscis_initial_approvals_window"] is None and r["oews_median_wage"] is None for r in rows)
    assert len(rows) == jobs.build_mart_fact(spark, sf0001).count()


def test_missing_filings_fail(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        jobs.build_mart_fact(spark, str(tmp_path)).count()


def test_refresh_stages_every_source(spark, sf0001):
    from sponsorscope.plans import refresh as R

    run = R.Refresh(spark, sf0001)
    for name, action in run.stage_sources():
        action()
    for source in ("filings", "petitions", "market_wages", "institutions", "nonprofits", "companies", "bls_series",
                   "layoff_notices", "filings_usable", "filings_quarantine", "bls_rejected"):
        run.staged(source).count()
    assert run.staged("petitions").count() == jobs.ingest_petitions(spark, sf0001).count()


def test_stopped_refresh_resumes_to_the_same_state(spark, sf0001, tmp_path, monkeypatch):
    import os

    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), tmp_path / name)
    source = str(tmp_path)

    def stopped(*_args, **_kwargs):
        raise KeyboardInterrupt  # made up: the run is killed at its third source

    with monkeypatch.context() as patch:
        patch.setattr(refresh.Pipeline, "staged_market_wages", property(stopped))
        try:
            refresh.incremental_refresh(spark, source)
        except KeyboardInterrupt:
            pass
    with monkeypatch.context() as patch:
        patch.setattr(refresh.ST, "stage_petitions", lambda raw: raw.select("no_such_column"))
        run = refresh.Refresh(spark, source, run_key="broken")
        run.run_stages(run.stage_sources(only={"petitions"}))
    assert [f[0] for f in run.failed] == ["stage:petitions"]
    assert spark.read.parquet(run.path("state", "failures")).count() == 1
    refresh.incremental_refresh(spark, source)
    assert _sorted(spark.read.parquet(run.path("marts", "mart_scored"))) == _sorted(jobs.score_mart(spark, sf0001))


def test_vanished_years_leave_a_whole_table(spark, tmp_path):
    from sponsorscope.plans.warehouse import write_table

    path, rows = str(tmp_path / "t"), spark.range(4).selectExpr("id", "id % 2 year")
    write_table(rows, path, ["year"])
    write_table(rows.where("year = 0"), path, ["year"])
    assert spark.read.parquet(path).count() == 4
    write_table(rows.where("year = 0"), path, ["year"], whole=True)
    assert spark.read.parquet(path).count() == 2


def test_jobs_write_the_tables_they_return(spark, sf0001):
    run = refresh.Refresh(spark, sf0001)
    yearly = {"filings": jobs.ingest_filings, "petitions": jobs.ingest_petitions, "filings_quarantine": jobs.quarantine_bad_filings}
    for name, job in yearly.items():
        returned = _sorted(job(spark, sf0001))
        assert returned and returned == _sorted(run.yearly(name).read())
    assert _sorted(run.staged("filings")) == _sorted(run.p.staged_filings)
    assert run.staged("filings").count() == run.staged("filings_usable").count() + run.staged("filings_quarantine").count()
    whole = {
        "staging/market_wages": jobs.ingest_market_wages, "enriched/filings": jobs.enrich_filings, "marts/mart_fact": jobs.build_mart_fact,
        "marts/mart_scored": jobs.score_mart, "shortlists/personalized": jobs.personalized_shortlists,
    }
    for path, job in whole.items():
        returned = _sorted(job(spark, sf0001))
        assert returned and returned == _sorted(spark.read.parquet(run.path(path)))


def test_second_run_appends_nothing_to_ledgers(spark, sf0001, tmp_path):
    import os

    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), tmp_path / name)
    source = str(tmp_path)
    ledgers = {
        "employer_matches": jobs.employer_match_ledger, "employer_review": jobs.employer_review_queue, "geo_review": jobs.geo_review_queue,
    }
    for name, job in ledgers.items():
        first = _sorted(job(spark, source))
        assert first == _sorted(job(spark, source))
        path = f"{warehouse_for(spark, source)}/ledgers/{name}"
        assert first == (_sorted(spark.read.parquet(path)) if first else [])


def test_emptied_year_disappears_when_it_is_restaged(spark, sf0001, tmp_path):
    import os

    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), tmp_path / name)
    run = refresh.Refresh(spark, str(tmp_path))
    run.write_filings()
    run.split_filings()
    tables = ("filings", "filings_usable", "filings_quarantine")
    before = {name: _sorted(run.staged(name).where("fiscal_year <> 2023")) for name in tables}
    assert run.staged("filings").where("fiscal_year = 2023").count() > 0
    later = refresh.Refresh(spark, str(tmp_path))
    later.p.src._cache["lca_filings"] = later.p.src.lca_filings.where("fiscal_year <> 2023")
    later.write_filings([2023])
    later.split_filings([2023])
    assert {name: _sorted(later.staged(name)) for name in tables} == before


def test_mended_file_counts_as_whole(spark):
    from sponsorscope.sources import manifest

    # Made up: a petition file that landed without its employer column, and whole in the next run.
    files = [(1, "petitions", "a.csv", ["Initial Approval", "Initial Denial"]), (2, "petitions", "a.csv", ["Employer", "Initial Approval", "Initial Denial"]),
             (1, "petitions", "b.csv", ["Employer"])]
    landed = spark.createDataFrame(files, "run_id int, source string, file_name string, headers array<string>")
    broken = manifest.petition_files_missing_columns(manifest.latest_entries(landed))
    assert [r["file_name"] for r in broken.collect()] == ["b.csv"]


def test_replaced_table_stays_readable_for_those_who_read_it(spark, tmp_path):
    from sponsorscope.plans.warehouse import read_table, write_table

    path = str(tmp_path / "marts" / "t")
    first = write_table(spark.range(3), path)
    reader = read_table(spark, path)
    write_table(spark.range(5), path)
    assert first.count() == reader.count() == 3
    assert read_table(spark, path).count() == spark.read.parquet(path).count() == 5


def test_jobs_may_replace_one_table_at_the_same_time(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from sponsorscope.plans.warehouse import write_table

    path = str(tmp_path / "marts" / "t")
    with ThreadPoolExecutor(4) as pool:
        tables = list(pool.map(lambda n: write_table(spark.range(n), path), range(1, 13)))
    assert [t.count() for t in tables] == list(range(1, 13))
    ids = sorted(r[0] for r in spark.read.parquet(path).collect())
    assert ids and ids == list(range(len(ids)))
