"""Tests that retrying tasks that fail mid-execution (e.g. on executor loss) does not change results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedpulse.operators import clustering
from feedpulse.operators.tokens import with_tokens
from feedpulse.plans.dataset import Dataset
from feedpulse.session import overridden
from feedpulse.sources.topics import FolderTopic
from feedpulse.streaming.ingest import DumpLoader
from tests.support import assert_same_rows, small_lexicon


@pytest.fixture(autouse=True)
def small_batches(spark):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged failure")

    return df.repartition(3).mapInArrow(fail_once, df.schema)


def test_lines_are_published_exactly_once_with_unique_offsets(spark, awkward, tmp_path):
    lines = Dataset(spark, awkward).lines().selectExpr("raw_line AS message")
    topic = FolderTopic(spark, str(tmp_path / "topic"), "raw")
    DumpLoader(spark, str(tmp_path / "loader"), topic).process(
        inject_task_failures(lines), 0
    )
    assert_same_rows(topic.read().selectExpr("string(payload)"), lines)
    assert (
        topic.read().select("partition_id", "msg_offset").distinct().count()
        == lines.count()
    )


def test_cluster_update_does_not_double_count_points(spark, awkward):
    data = Dataset(spark, awkward)
    vectors = data.word_vectors()
    model = data.model("start_model")
    posts = with_tokens(data.texts()).select("tokens")
    baseline, _ = clustering.update(vectors.points(posts), model)
    retried, _ = clustering.update(vectors.points(inject_task_failures(posts)), model)
    np.testing.assert_allclose(retried.centers, baseline.centers, atol=1e-12)
    np.testing.assert_array_equal(retried.weights, baseline.weights)


def test_salted_word_joins_preserve_all_rows(spark, awkward):
    lexicon = small_lexicon(spark, max_inlined_words=0)
    tweets = Dataset(spark, awkward).texts().select("row_id", "text")
    assert_same_rows(
        lexicon.score(inject_task_failures(tweets)), small_lexicon(spark).score(tweets)
    )
