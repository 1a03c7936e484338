"""Analytics for feeds of social posts.

A topic is a folder, whose last part is its name, or kafka://host:port/name. A job keeps its
checkpoint and tables in --folder; run it again with the same folder and it resumes.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedpulse.jobs.engagement import (
    DocumentEngagementTables,
    EngagementTables,
    ScoredEngagementTables,
)
from feedpulse.jobs.ingest import IngestJob, run_engagement_pipeline
from feedpulse.operators import offsets
from feedpulse.operators.clustering import (
    DEFAULT_CLUSTERS,
    DEFAULT_DECAY,
    DEFAULT_SEED,
    ClusterModel,
)
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.sentiment import Lexicon
from feedpulse.plans.catalog import named_queries
from feedpulse.scratch import new_scratch_path
from feedpulse.session import build_session
from feedpulse.sources.documents import (
    Collection,
    DocumentStore,
    ExternalCollection,
    JsonCollection,
)
from feedpulse.sources.dumps import stream_dump
from feedpulse.sources.lexicons import read_modifiers, read_valences
from feedpulse.sources.tables import read_current
from feedpulse.sources.topics import ANALYSIS_GROUP, open_topic
from feedpulse.sources.word_vectors import read_word_vectors
from feedpulse.streaming.clusters import BacklogSentiment, OnlineKMeans, TopicSentiment
from feedpulse.streaming.ingest import DumpLoader, Relay
from feedpulse.streaming.job import LIVE_TRIGGER_INTERVAL, StreamJob, print_stream
from feedpulse.streaming.monitoring import MessageCounts
from feedpulse.streaming.posts import Enrichment

TOPIC_SENTIMENT_MODE = 0
ENRICHMENT_MODE = 1

Arguments = argparse.Namespace

_MONGODB = {"nargs": 3, "metavar": ("URI", "DATABASE", "NAME")}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is analyze and args.mode == TOPIC_SENTIMENT_MODE and not args.vectors:
        parser.error(f"mode {TOPIC_SENTIMENT_MODE} needs --vectors")
    if (
        args.run is analyze
        and args.batch_size
        and (args.follow or args.mode == ENRICHMENT_MODE)
    ):
        parser.error(
            f"--batch-size is for mode {TOPIC_SENTIMENT_MODE} without --follow"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("feedpulse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def load(spark: SparkSession, args: Arguments) -> None:
    """Publish every line of a dump to a topic."""
    job = DumpLoader(spark, args.folder, open_topic(spark, args.topic))
    _run_stream(job, stream_dump(spark, args.dump), args)


def relay(spark: SparkSession, args: Arguments) -> None:
    """Copy a topic to another without rate-limit notices and broken messages."""
    job = Relay(spark, args.folder, open_topic(spark, args.target), args.strict)
    _run_stream(job, open_topic(spark, args.source).stream(), args)
    _show(job.volumes(), args)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a dump, relay it, and account for every message."""
    raw, filtered = (
        each and open_topic(spark, each) for each in (args.raw, args.filtered)
    )
    job = IngestJob(spark, args.dump, args.folder, raw, filtered)
    job.run()
    _show(job.account(), args)


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Mode 0: cluster posts online and report sentiment per cluster. Mode 1: score and store."""
    lexicon = _load_lexicon(spark, args)
    topic = open_topic(spark, args.topic)
    start = None
    if args.commits:
        commits = spark.read.parquet(args.commits)
        positions = offsets.committed_positions(
            commits.filter(commits.group_name == args.group)
        )
        start = offsets.get_starting_offsets_by_topic(positions).get(topic.name)
    if args.batch_size:
        job = BacklogSentiment(
            spark, args.folder, _build_online_kmeans(spark, args), lexicon, args.group
        )
        job.catch_up(topic.read(start), args.batch_size)
        return
    if args.mode == TOPIC_SENTIMENT_MODE:
        job = TopicSentiment(
            spark, args.folder, _build_online_kmeans(spark, args), lexicon
        )
    else:
        job = Enrichment(spark, args.folder, lexicon, _open_document_store(spark, args))
    _run_stream(job, topic.stream(start), args)


def engagement(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the engagement tables from stored tweets or posts, and answer the four questions."""
    if store := _open_document_store(spark, args):
        stored = store.read()
        kind = DocumentEngagementTables
    else:
        stored = spark.read.parquet(args.posts)
        kind = (
            EngagementTables if "row_id" in stored.columns else ScoredEngagementTables
        )
    tables = kind(spark, args.folder)
    tables.rebuild(stored)
    _show_answers(tables, args)


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Carry a dump through ingest, scoring and storage to the four engagement questions."""
    _show_answers(
        run_engagement_pipeline(
            spark, args.dump, args.folder, _load_lexicon(spark, args)
        ),
        args,
    )


def count(spark: SparkSession, args: Arguments) -> None:
    """Count a topic's messages, and those that are not valid JSON."""
    job = MessageCounts(spark, args.folder)
    _run_stream(job, open_topic(spark, args.topic).stream(), args)
    _show(job.result(), args)


def tail(spark: SparkSession, args: Arguments) -> None:
    """Show the last records of each partition of a topic."""
    topic = open_topic(spark, args.topic)
    if args.follow:
        start = offsets.get_starting_offsets_by_topic(
            offsets.get_rewound_positions(topic.read(), args.number)
        ).get(topic.name)
        records = offsets.decode_records(topic.stream(start))
        checkpoint = new_scratch_path(spark, "tail")
        print_stream(records, checkpoint, args.follow).awaitTermination()
    else:
        records = offsets.decode_records(offsets.tail(topic.read(), args.number))
        _show(records.orderBy("partition_id", "msg_offset"), args)


def find(spark: SparkSession, args: Arguments) -> None:
    """Query any fields of the messages in a collection or posts table."""
    _show(
        Collection(spark, args.collection).find(args.fields, args.where, args.select),
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset folder."""
    result = named_queries()[args.name](spark, args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _run_stream(job: StreamJob, stream: DataFrame, args: Arguments) -> None:
    job.start(stream, args.follow).awaitTermination()


def _load_lexicon(spark: SparkSession, args: Arguments) -> Lexicon:
    return Lexicon(
        read_valences(spark, args.lexicon), read_modifiers(spark, args.modifiers)
    )


def _build_online_kmeans(spark: SparkSession, args: Arguments) -> OnlineKMeans:
    vectors = WordVectors(read_word_vectors(spark, args.vectors))
    if args.start_model:
        start = ClusterModel.from_table(read_current(spark, args.start_model))
    else:
        start = ClusterModel.random(vectors.width, args.clusters, seed=args.seed)
    return OnlineKMeans(vectors, start, args.decay)


def _open_document_store(spark: SparkSession, args: Arguments) -> DocumentStore | None:
    if args.mongodb:
        return ExternalCollection.mongodb(spark, *args.mongodb)
    return JsonCollection(spark, args.documents) if args.documents else None


def _show(result: DataFrame, args: Arguments) -> None:
    result.show(args.rows, truncate=False)


def _show_answers(tables: EngagementTables, args: Arguments) -> None:
    for question, answer in tables.answers().items():
        print(question)
        _show(answer, args)


def _build_parser() -> argparse.ArgumentParser:
    as_written = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "feedpulse", description=__doc__, formatter_class=as_written
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored, live, scored = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    stored.add_argument(
        "--folder", required=True, help="for the job's checkpoint and tables"
    )
    live.add_argument(
        "--follow",
        nargs="?",
        const=LIVE_TRIGGER_INTERVAL,
        metavar="INTERVAL",
        help=f"run until stopped, with a batch every INTERVAL ({LIVE_TRIGGER_INTERVAL} if left out)",
    )
    word_list = "Parquet table or .tsv file of word, {}; by default a small English one"
    scored.add_argument("--lexicon", help=word_list.format("valence"))
    scored.add_argument("--modifiers", help=word_list.format("kind"))

    def command(run: Callable, operands: str, *options) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        subparser = commands.add_parser(
            name,
            parents=options,
            help=summary,
            description=summary,
            formatter_class=as_written,
        )
        for operand in operands.split():
            subparser.add_argument(operand)
        subparser.add_argument(
            "--rows", type=int, default=100, help="most rows to print per table"
        )
        subparser.set_defaults(run=run)
        return subparser

    command(load, "dump topic", stored, live)

    option = command(relay, "source target", stored, live).add_argument
    option("--strict", action="store_true", help="fail on a malformed message")

    option = command(ingest, "dump", stored).add_argument
    option("--raw", help="an empty topic for all lines; by default inside --folder")
    option(
        "--filtered",
        help="an empty topic for the kept lines; by default inside --folder",
    )

    option = command(analyze, "", stored, live, scored).add_argument
    option("mode", type=int, choices=(TOPIC_SENTIMENT_MODE, ENRICHMENT_MODE))
    option("topic")
    option(
        "--commits", help="a Parquet table of commits, to start where --group stopped"
    )
    option("--group", default=ANALYSIS_GROUP, help="the consumer group in --commits")
    option(
        "--batch-size",
        type=int,
        help="mode 0: offsets per partition in a batch of the backlog",
    )
    option(
        "--vectors",
        help="mode 0: Parquet table of word, vector, or a saved Word2Vec model",
    )
    option(
        "--start-model",
        help="mode 0: a saved model to start from instead of random centers",
    )
    option(
        "--clusters", type=int, default=DEFAULT_CLUSTERS, help="mode 0: random centers"
    )
    option(
        "--seed", type=int, default=DEFAULT_SEED, help="mode 0: for the random centers"
    )
    option(
        "--decay",
        type=float,
        default=DEFAULT_DECAY,
        help="mode 0: weight kept per batch",
    )
    option(
        "--mongodb", **_MONGODB, help="mode 1: a collection that also gets the posts"
    )
    option("--documents", help="mode 1: instead, a folder that gets them as JSON lines")

    source = command(engagement, "", stored).add_mutually_exclusive_group(required=True)
    source.add_argument(
        "posts", nargs="?", help="a Parquet table of tweets or of scored posts"
    )
    source.add_argument("--mongodb", **_MONGODB, help="a collection of scored posts")
    source.add_argument("--documents", help="a folder of scored posts as JSON lines")

    command(run_all, "dump", stored, scored)
    command(count, "topic", stored, live)

    option = command(tail, "topic", live).add_argument
    option(
        "-n",
        "--number",
        type=int,
        default=offsets.DEFAULT_REWIND,
        help="offsets to go back",
    )

    option = command(find, "collection").add_argument
    option(
        "fields",
        help="the fields to read as DDL, like 'id bigint, user struct<name: string>'",
    )
    option("--where", default="true", help="a SQL condition on the fields")
    option(
        "--select", nargs="+", default=["*"], help="the fields to show, like user.name"
    )

    queries = named_queries()
    subparser = command(query, "")
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument("dataset")
    subparser.add_argument(
        "--output", help="a new folder for the result, instead of printing it"
    )
    subparser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    return parser
