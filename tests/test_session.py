"""Stored tables are keyed by the files of their inputs."""

from innsight.session import files_digest


def test_a_changed_file_in_a_nested_folder_changes_the_digest(spark, tmp_path):
    table = str(tmp_path / "t.parquet")
    spark.range(3).selectExpr("id", "id AS day").write.partitionBy("day").parquet(table)
    before = files_digest(spark, [table])
    assert files_digest(spark, [table]) == before
    spark.range(9).write.mode("overwrite").parquet(f"{table}/day=1")
    assert files_digest(spark, [table]) != before
