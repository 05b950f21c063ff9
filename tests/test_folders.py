"""Tables stored as folders of part files, and stored features after a change of their source."""

from pyspark.sql import functions as F

from riftlens.operators import heatmaps
from riftlens.sources import files
from riftlens.sources.tables import keyed_dir, read_table
from riftlens.streaming import documents_stream


def test_streams_read_folders_of_part_files(spark, sf_small, tmp_path):
    for name in ("match_docs", "timeline_docs"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = documents_stream.ingest_documents_stream(spark, sf_small)
    parts = documents_stream.ingest_documents_stream(spark, str(tmp_path))
    assert parts.count() == whole.count() > 0


def test_changed_tables_get_a_new_feature_folder(spark, tmp_path):
    source = str(tmp_path)
    spark.range(3).write.parquet(f"{source}/match_docs.parquet")
    first = keyed_dir(spark, "features", source, lo=10)
    assert keyed_dir(spark, "features", source + "/", lo=10) == first
    spark.range(5).write.mode("append").parquet(f"{source}/match_docs.parquet")
    assert keyed_dir(spark, "features", source, lo=10) != first


def test_reports_keep_text_exactly(spark, tmp_path):
    # made-up names with outer spaces, quotes and line breaks
    names = [" Ahri", "Ahri ", 'Kai"Sa', "a,b", "two\nlines", None]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "champion string, games int")
    files.write_report(df, f"{tmp_path}/report")
    back = files.read_report(spark, f"{tmp_path}/report", df.schema)
    assert sorted((r.games, r.champion) for r in back.collect()) == list(enumerate(names))


def test_heatmap_accepts_late_minutes(spark):
    rows = spark.range(30).select(F.lit("GOLD").alias("tier"), F.lit(70).alias("minute"), F.lit(1).alias("win"),
                                  F.lit(1).alias("bin"))
    cells = heatmaps._cells(rows.union(rows.withColumn("minute", F.lit(6))), F.col("bin"), 80)
    grid = heatmaps._grid(cells, 3, 0, 80, 20)
    assert {(r.bin, r.minute) for r in grid.where("samples = 30").collect()} == {(1, 6), (1, 70)}
