"""The command-line runner writes a job's rows."""

from specflow.__main__ import main
from specflow.jobs import JOBS


def test_every_job_is_named_once():
    assert len(JOBS) == len(set(JOBS.values()))


def test_tune_sets_partition_targets(spark):
    from specflow.session import tune

    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.shuffle.partitions")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        tune(spark, partition_bytes="64m", shuffle_partitions=16)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("64m", str(64 * 1024 * 1024))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_existing_output_is_refused_unless_replaced(spark, sf001, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "out")
    main(["map_field_types", sf001, "--output", out])
    with pytest.raises(AnalysisException):
        main(["map_field_types", sf001, "--output", out])
    main(["map_field_types", sf001, "--output", out, "--replace"])
    assert spark.read.parquet(out).count() > 0
