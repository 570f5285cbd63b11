"""What the data tests store before they run."""

from small_warehouse import write_tables
from tarmac.plans import jobs
from tarmac.plans.checks import FOREIGN_KEYS


def folder_of_fact(found):
    return next(f.rsplit("/", 1)[0] for f in found.inputFiles() if "/core/fact_flights/" in f)


def test_relationships_store_only_the_foreign_keys(spark):
    found = jobs.check_relationships_job(spark, write_tables(spark))
    assert spark.read.parquet(folder_of_fact(found)).columns == [c for c, _, _ in FOREIGN_KEYS]
    assert "Generate explode" not in found._jdf.queryExecution().toString()


def test_all_tests_share_the_staged_flights(spark):
    source = write_tables(spark)
    root = folder_of_fact(jobs.warehouse_checks_job(spark, source)).removesuffix("/core/fact_flights")
    assert spark.read.parquet(f"{root}/stg/stg_flights").count() == spark.read.parquet(f"{source}/flight_records.parquet").count()
