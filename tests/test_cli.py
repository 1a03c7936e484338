"""End-to-end CLI tests using a synthetic tweet dump."""

import re

import pytest

from feedpulse.cli import main
from tests.support import collect_sorted_rows

DUMP = """\
{"id":100,"text":"I love Spark","favorite_count":1,"place":{"floor":3}}
{"limit":{"track":12}}
{"id":101,"text":"not good","retweeted_status":{"id":100,"retweet_count":5,"favorite_count":9}}
{cut off
"""


@pytest.fixture
def run(spark, awkward, tmp_path, capsys):
    """Provide a CLI runner that expands "~" to `tmp_path` and returns stdout without padding."""
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "monday.txt").write_text(DUMP)
    lexicon_args = "--lexicon @/sentiment_lexicon.parquet --modifiers @/sentiment_modifiers.parquet"

    def run_command(command: str) -> str:
        command = (
            command.replace("LEXICON", lexicon_args)
            .replace("~", str(tmp_path))
            .replace("@", awkward)
        )
        main([arg.replace("+", " ") for arg in command.split()])
        return re.sub(r" +\|", "|", capsys.readouterr().out)

    return run_command


def test_runs_pipeline_stages_individually(spark, run, tmp_path):
    run("load ~/dump ~/raw --folder ~/loader")
    assert "|notice|1|22|" in run("relay ~/raw ~/clean --folder ~/relay")
    assert "|raw|4|1|" in run("count ~/raw --folder ~/counter")
    tail_output = run("tail ~/raw -n 1")
    assert "|{cut off|false|" in tail_output and "not good" not in tail_output

    run(
        "analyze 0 ~/clean --folder ~/topics LEXICON --vectors @/word_vectors.parquet --clusters 1"
    )
    totals = spark.read.parquet(f"{tmp_path}/topics/totals")
    assert collect_sorted_rows(
        totals.select("n_tweets", "sum_positive", "mean_neutral")
    ) == [(2, 1.8, 0.1)]

    run("analyze 1 ~/clean --folder ~/store LEXICON")
    assert "|3|" in run(
        "find ~/store/posts place+struct<floor:bigint> --select place.floor"
    )
    assert "|100|5|9|" in run("engagement ~/store/posts --folder ~/engagement")


def test_sentiment_scoring_supports_builtin_and_tsv_lexicons(spark, run, tmp_path):
    def read_positive_sentiment(output_dir: str) -> list:
        posts = spark.read.parquet(f"{tmp_path}/{output_dir}/posts")
        return collect_sorted_rows(
            posts.filter("id = 100").select("positive_sentiment")
        )

    run("load ~/dump ~/raw --folder ~/loader")
    run("analyze 1 ~/raw --folder ~/built-in --documents ~/documents")
    assert read_positive_sentiment("built-in") == [(0.8,)]
    assert "|100|5|9|" in run(
        "engagement --documents ~/documents --folder ~/engagement"
    )

    lines = ["word\tvalence", "", "Spark\t1\t0.5", "spark\t3", ':"(\t-2', "love\tNaN"]
    (tmp_path / "own.tsv").write_text("\n".join(lines))
    run("analyze 1 ~/raw --folder ~/own --lexicon ~/own.tsv")
    assert read_positive_sentiment("own") == [(0.75,)]


def test_live_job_resumes_from_backfill_model_and_commits(spark, run, tmp_path):
    analyze_command = "analyze 0 ~/raw --vectors @/word_vectors.parquet"
    run("load ~/dump ~/raw --folder ~/loader")
    run(f"{analyze_command} --folder ~/backlog --clusters 1 --batch-size 2")
    (tmp_path / "dump" / "tuesday.txt").write_text('{"text":"rain"}\n')
    run("load ~/dump ~/raw --folder ~/loader")
    run(
        f"{analyze_command} --folder ~/live --start-model ~/backlog/models --commits ~/backlog/commits"
    )
    (model,) = spark.read.parquet(f"{tmp_path}/live/models").collect()
    assert model.weight == pytest.approx(((0.6 + 1) * 0.6 + 1) * 0.6 + 1)


def test_ingest_reports_rejects_and_writes_valid_records(run):
    assert "|rejects|1|8|" in run("ingest ~/dump --folder ~/ingest --filtered ~/clean")
    assert "|clean|2|0|" in run("count ~/clean --folder ~/counter")


def test_run_all_prints_engagement_results(run):
    output = run("run-all ~/dump --folder ~/all LEXICON")
    assert "most_favorited" in output and "|100|5|9|" in output


def test_named_query_writes_parquet_output(spark, run, tmp_path):
    run("query topic_end_offsets @ --output ~/ends")
    assert spark.read.parquet(f"{tmp_path}/ends").count() == 8


def test_clustering_requires_word_vectors(run):
    with pytest.raises(SystemExit):
        run("analyze 0 ~/clean --folder ~/topics LEXICON")
