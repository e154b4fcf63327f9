import pytest

from tillbook.cli import build_parser, find_jobs, main


def test_jobs_are_discovered_and_have_help_text():
    jobs = find_jobs()
    assert {"full_analytics_run", "clean_sales", "stream_feed_quality"} <= jobs.keys()
    assert "load_panel" not in jobs and "anomaly_stage" not in jobs
    assert all(name in build_parser().format_help() for name in list(jobs)[:3])
    assert all(job.__doc__.splitlines()[0].endswith(".") for job in jobs.values())


def test_cli_options_match_job_parameters():
    args = build_parser().parse_args(
        ["segment_stores", "data", "--n-segments", "3", "--sweep"]
    )
    assert (args.n_segments, args.sweep, args.out_dir) == (3, True, None)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["store_attributes", "data", "--sweep"])


def test_job_runs_with_options_and_writes_result(
    spark, small_dir, tmp_path, capsys, caplog
):
    main(["temporal_split", small_dir, "--out-dir", str(tmp_path), "--test-weeks", "2"])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        result_df.filter("split = 'test'").select("week_date").distinct().count() == 2
    )
    assert "weekly_sales" in capsys.readouterr().out and "first_date" in caplog.text
