"""The runs table: one run's metric rows, replaced as a whole on rerun."""

from callscore.sources.runs import log_run, read_runs, run_history

METRICS = "metric string, value double, model_names string"


def test_rerun_replaces_only_its_rows(spark, tmp_path):
    root = str(tmp_path / "runs")
    first = spark.createDataFrame([("n_documents", 3.0, "m1"), ("mean_stability", 0.5, "m1")], METRICS)
    other = spark.createDataFrame([("n_documents", 7.0, "m2")], METRICS)
    stored = log_run(spark, first, root, "0042", "exp", "out/a.csv").collect()
    assert {r.run_id for r in stored} == {"0042"}
    log_run(spark, other, root, "run-b", "exp", "out/b.csv")
    rerun = spark.createDataFrame([("n_documents", 4.0, "m1,m3")], METRICS)
    log_run(spark, rerun, root, "0042", "exp", "out/a2.csv")
    runs = read_runs(spark, root).collect()
    got = sorted((r.run_id, r.metric, r.value, r.params["model_name"], r.artifact_path) for r in runs)
    assert got == [("0042", "n_documents", 4.0, "m1,m3", "out/a2.csv"), ("run-b", "n_documents", 7.0, "m2", "out/b.csv")]
    history = run_history(spark, root, "0042").where("metric = 'n_documents'").orderBy("rank").collect()
    assert [r.value for r in history] == [4.0, 3.0]
