import pytest

from retailspark.plans import runner


@pytest.fixture()
def one_stage(monkeypatch):
    """A run of one stage that copies the products and counts its calls."""
    calls = []

    def copy_products(t):
        calls.append(t)
        return t.products

    monkeypatch.setattr(runner, "stages", lambda out: [("copy", copy_products, False)])
    return calls


def made_up_products(spark, folder, rows):
    spark.range(rows).withColumnRenamed("id", "product_id").write.parquet(f"{folder}/products.parquet")
    return folder


def statuses(df):
    return [(r.stage_name, r.status) for r in df.collect()]


def test_another_folder_is_another_run(spark, scratch_dir, one_stage):
    first = made_up_products(spark, f"{scratch_dir}/a", 3)
    second = made_up_products(spark, f"{scratch_dir}/b", 5)
    for folder, runs in ((first, 1), (second, 2), (first, 2)):  # the third finds its result complete
        assert statuses(runner.end_to_end_run(spark, folder, f"{scratch_dir}/out")) == [("copy", "done")]
        assert len(one_stage) == runs
    kept = f"{scratch_dir}/out/{runner.input_identity(spark, second)}/stages/copy"
    assert spark.read.parquet(kept).count() == 5


def test_a_failed_stage_keeps_its_error_and_runs_again(spark, scratch_dir, monkeypatch):
    folder = made_up_products(spark, f"{scratch_dir}/a", 3)

    def broken(t):
        raise ValueError("no such column: colour")

    monkeypatch.setattr(runner, "stages", lambda out: [("copy", broken, False), ("next", broken, False)])
    assert statuses(runner.end_to_end_run(spark, folder, f"{scratch_dir}/out")) == [("copy", "failed")]
    kept = f"{scratch_dir}/out/{runner.input_identity(spark, folder)}/stages/copy_error"
    assert "colour" in spark.read.parquet(kept).first().error
    monkeypatch.setattr(runner, "stages", lambda out: [("copy", lambda t: t.products, False)])
    assert statuses(runner.end_to_end_run(spark, folder, f"{scratch_dir}/out")) == [("copy", "done")]


def test_an_input_resumes_on_its_own_tables_after_another_ran(spark, scratch_dir, monkeypatch):
    first = made_up_products(spark, f"{scratch_dir}/a", 3)
    second = made_up_products(spark, f"{scratch_dir}/b", 5)
    out, stopped, seen = f"{scratch_dir}/out", [True], []

    def stages(folder):
        def ingest(t):
            t.products.write.mode("overwrite").parquet(f"{folder}/raw/products")
            return t.products.limit(1)

        def copy_ingested(t):
            if stopped:
                raise RuntimeError(stopped.pop())
            seen.append(t.products.count())
            return t.products

        return [("ingest", ingest, False), ("copy", copy_ingested, True)]

    monkeypatch.setattr(runner, "stages", stages)
    assert statuses(runner.end_to_end_run(spark, first, out)) == [("ingest", "done"), ("copy", "failed")]
    for folder in (second, first):
        assert statuses(runner.end_to_end_run(spark, folder, out)) == [("ingest", "done"), ("copy", "done")]
    assert seen == [5, 3]
    for folder, rows in ((first, 3), (second, 5)):
        own = f"{out}/{runner.input_identity(spark, folder)}"
        assert spark.read.parquet(f"{own}/raw/products").count() == rows
        assert spark.read.parquet(f"{own}/stages/copy").count() == rows
