"""Tests that operators assigning row numbers per task are deterministic under shuffle file loss."""

import pytest
from pyspark.sql import DataFrame

from feedpulse.llm import workspace
from feedpulse.llm.exact_dedup import find_exact_duplicates
from feedpulse.llm.mixing import plan_mix
from feedpulse.llm.substring_dedup import remove_repeated_strings
from feedpulse.session import overridden
from tests.llm.corpora import documents, generate_text

OPERATORS = {
    "exact_dedup": lambda corpus: find_exact_duplicates(corpus, fan_in=2),
    "mixing": lambda corpus: plan_mix(corpus, {"web": 1, "books": 3}),
    "substring_dedup": remove_repeated_strings,
}

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def inject_shuffle_loss(df: DataFrame) -> DataFrame:
    """Evaluate `df`, dropping all shuffle outputs after half of its final-stage tasks have run."""
    spark, rdd = df.sparkSession, df.rdd
    sc = spark.sparkContext
    partitions = list(range(rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(rdd, iter, partitions[::2])
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    rows_after_loss = sc.runJob(rdd, iter, partitions[1::2])
    return spark.createDataFrame(rows_before_loss + rows_after_loss, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_by_shuffle_loss_at_every_step(spark, monkeypatch, name):
    texts = [
        f"{generate_text(n % 40, 30)} {generate_text(100 + n % 4, 50)}"
        for n in range(60)
    ]
    rows = [
        (n, text, "en", "web" if n % 3 else "books") for n, text in enumerate(texts)
    ]
    corpus = documents(spark, rows)
    original_copy = workspace._copy
    with overridden(spark, FORCE_SHUFFLE_SETTINGS):
        baseline = OPERATORS[name](corpus).collect()
        monkeypatch.setattr(
            workspace,
            "_copy",
            lambda df, path: original_copy(inject_shuffle_loss(df), path),
        )
        recovered = OPERATORS[name](corpus).collect()
    assert len(baseline) == len(rows)
    assert sorted(recovered) == sorted(baseline)
