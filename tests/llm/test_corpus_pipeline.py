import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_narrow_the_documents_and_pack_the_rest(spark, sf0001, tokenizer_dir):
    docs = all_docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == all_docs.columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_texts_reach_python_in_small_batches(spark, sf0001, tokenizer_dir, stage):
    """All texts of a task at once would fill the memory of its executor and worker."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, spark.read.parquet(f"{sf0001}/documents.parquet").limit(20), sf0001)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    # 30 MB of made-up text in one task.
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = [row["size"] for row in texts.mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 30_000_000 and max(found) < 5_000_000
