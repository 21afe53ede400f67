"""Publishing: versions appear whole or not at all."""

from authlytics.plans import curated, dashboard
from authlytics.sources import publish as P


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_published_tables_equal_the_computed_ones(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    root = str(tmp_path / "published")
    assert rows(dashboard.refresh_minute_metrics(spark, data, publish_to=root)) == \
        rows(dashboard.refresh_minute_metrics(spark, data, publish=False))
    assert rows(curated.refresh_enriched(spark, data, publish_to=str(tmp_path / "curated"))) == \
        rows(curated.refresh_enriched(spark, data, publish=False))
    assert P.latest_version(spark, root) is not None


def test_unmarked_versions_stay_invisible(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.createDataFrame([(1,)], "x int")
    P.write_version(spark, root, {"t": first}, version="00000000000000000001")
    # a refresh that died before its marker: written, never published
    spark.createDataFrame([(2,)], "x int").write.parquet(P.version_path(root, "00000000000000000002", "t"))
    assert P.latest_version(spark, root) == "00000000000000000001"
    assert [r.x for r in P.read_published(spark, root, "t").collect()] == [1]
    P.mark_published(spark, root, "00000000000000000002")
    assert [r.x for r in P.read_published(spark, root, "t").collect()] == [2]


def test_command_line_lists_and_runs_queries(spark, data_root, capsys, tmp_path):
    from authlytics.__main__ import available, main
    assert "kpi_summary" in available() and "route_topics" in available()
    assert main(["--list"]) == 0
    assert "kpi_summary" in capsys.readouterr().out
    out = str(tmp_path / "kpi")
    assert main(["kpi_summary", "--data", f"{data_root}/sf0.001", "--set", "minutes=30", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_each_table_reads_its_own_newest_version(spark, tmp_path):
    root = str(tmp_path / "mixed")
    P.write_version(spark, root, {"a": spark.createDataFrame([(1,)], "x int")}, version="00000000000000000001")
    P.write_version(spark, root, {"b": spark.createDataFrame([(2,)], "x int")}, version="00000000000000000002")
    assert [r.x for r in P.read_published(spark, root, "a").collect()] == [1]
    assert [r.x for r in P.read_published(spark, root, "b").collect()] == [2]
