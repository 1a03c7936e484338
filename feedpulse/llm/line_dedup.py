"""Line-level deduplication using a suffix array over line ids. No Python runs on the executors.

Each document is represented as a sequence of line ids. Suffixes that start with the same run of
lines form a contiguous interval in the suffix array, and those sharing a longer run form a nested
interval. Each suffix's longest prefix that also occurs earlier is removed, which preserves the
first occurrence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    split,
    struct,
    transform,
)

from feedpulse.llm.documents import document_key
from feedpulse.llm.earlier_copies import with_earlier_match
from feedpulse.llm.skew import salted_join, with_exclusive_cumsum
from feedpulse.llm.suffix_array import SuffixArray, build_suffix_array
from feedpulse.llm.workspace import Workspace, materialize, workspace

_TRIM_CHARS = " \t\r\v\f"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 20, many_copies: int = 5
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `runs` for each document.

    A repeated run is removed if it has at least `min_lines` lines, at least `min_chars` characters
    in total, or a line that occurs at least `many_copies` times. Only repeats that are both short
    and rare are retained. Occurrences are ordered by id (nulls last) and then by line, including
    within a document. `runs` lists the maximal removed runs, each with its zero-based start `line`,
    its `length` and its `origin`, the document containing the first occurrence.

    Lines are compared after trimming whitespace. Blank lines are never removed, and they neither
    break a run nor count toward it. A null text stays null and has no lines. Rows with the same id
    and text are treated as one document, and each gets the same result. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    keyed_docs = documents.select(
        document_key().alias("sequence"), col("text").cast("string")
    )
    with workspace(documents.sparkSession) as ws:
        lines = ws.store(_assign_line_ids(keyed_docs, min_lines, min_chars))
        lines = _with_boilerplate(lines, many_copies, ws)
        deletions = materialize(
            _find_lines_to_remove(build_suffix_array(lines, ws), ws), "deleted-lines"
        )

    joined = keyed_docs.join(deletions, "sequence", "left").withColumn(
        "lines", _lines()
    )
    retained_indices = "array_except(sequence(0, size(lines) - 1), deleted)"
    return joined.selectExpr(
        "sequence.doc_id",
        rf"nvl2(deleted, array_join(transform({retained_indices}, i -> lines[i]), '\n'), text) AS text",
        "CAST(coalesce(array_size(lines), 0) AS long) AS n_lines",
        "CAST(coalesce(array_size(deleted), 0) AS long) AS n_removed",
        "coalesce(runs, array()) AS runs",
    )


def _lines() -> Column:
    return split("text", "\n")


def _assign_line_ids(
    keyed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per non-blank line, with the sort keys for occurrences as leading columns.

    `shortest_run` is the minimum number of lines for a run starting there to qualify for removal.
    """

    def trim_line(text: Column, line: Column) -> Column:
        return struct(line.alias("line"), btrim(text, lit(_TRIM_CHARS)).alias("text"))

    non_blank_lines = F.filter(
        transform(_lines(), trim_line), lambda line: line["text"] != ""
    )
    shortest_run = f"""
        if(length(each.text) >= {min_chars}, 1, aggregate(
            slice(filled, i + 1, {min_lines - 1}),
            named_struct('lines', 1, 'size', 0),
            (run, next) -> named_struct(
                'lines', run.lines + int(run.size + length(next.text) < {min_chars}),
                'size', run.size + length(next.text)),
            run -> run.lines))
    """
    line_struct = f"named_struct('line', each.line, 'text', each.text, 'shortest_run', {shortest_run})"
    return (
        keyed_docs.select("sequence", non_blank_lines.alias("filled"))
        .selectExpr(
            "sequence", f"posexplode(transform(filled, (each, i) -> {line_struct}))"
        )
        .toDF("sequence", "position", "each")
        .selectExpr(
            "sequence.doc_id IS NULL AS lacks_id",
            "sequence",
            "position",
            "each.line",
            "each.shortest_run",
            "substring(unhex(sha2(each.text, 256)), 1, 16) AS symbol",
        )
        .distinct()
    )


def _with_boilerplate(lines: DataFrame, many_copies: int, ws: Workspace) -> DataFrame:
    """Lower `shortest_run` so that a run qualifies once it includes a boilerplate line.

    A boilerplate line occurs at least `many_copies` times. `lines` must already be materialized.
    """
    short_lines = lines.filter("shortest_run > 1")
    line_counts = short_lines.groupBy("symbol").agg(count("*").alias("copies"))
    frequent_lines = ws.store(line_counts.filter(col("copies") >= many_copies))
    reverse_window = Window.partitionBy("sequence").orderBy(desc("position"))
    next_frequent_position = F.min(expr("nvl2(copies, position, NULL)")).over(
        reverse_window
    )
    adjusted_lines = salted_join(
        short_lines, frequent_lines, ["symbol"], "left"
    ).withColumn(
        "shortest_run",
        least("shortest_run", next_frequent_position - col("position") + 1),
    )
    return lines.filter("shortest_run = 1").unionByName(
        ws.store(adjusted_lines.drop("copies"))
    )


def _find_repeated_runs(entries: DataFrame, ws: Workspace) -> DataFrame:
    """Return entries with a repeated run, and their `first` suffix's `earlier` match, if any."""
    starts_interval = col("lcp") < col("first.shortest_run")
    flagged = entries.filter("length >= first.shortest_run").withColumn(
        "opens", starts_interval.cast("int")
    )
    numbered = with_exclusive_cumsum(flagged, "n_opened", col("opens"), ["index"], ws)
    interval = expr("n_opened + opens").alias("interval")
    with_matches = with_earlier_match(
        ws.store(numbered.select(*entries.columns, interval)), ws
    )
    matches = ws.store(with_matches.select("ranks", "first", "earlier", "copies"))
    return matches.filter("copies > 1 OR earlier IS NOT NULL")


def _find_lines_to_remove(suffix_array: SuffixArray, ws: Workspace) -> DataFrame:
    """Return the `deleted` line numbers and their `runs` for each document with lines to remove."""
    suffixes = salted_join(
        suffix_array.suffixes,
        _find_repeated_runs(suffix_array.entries, ws),
        ["ranks"],
        "left",
    )
    # Identical suffixes fully match their first occurrence, which may itself be a full duplicate.
    match_expr = """
        if(first.sequence = sequence AND first.position = position OR earlier.run = length,
            earlier, named_struct('run', nvl2(first, length, NULL), 'origin', first))
    """
    matched = suffixes.withColumn("copy", expr(match_expr)).select("*", "copy.*")
    spans = matched.withColumn("end", expr("coalesce(position + run, 0)"))
    doc_window = Window.partitionBy("sequence").orderBy("position")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    coverage = spans.withColumn(
        "end_above", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    run_struct = (
        "named_struct('line', line, 'length', run, 'origin', origin.sequence.doc_id)"
    )
    return (
        coverage.filter("position < greatest(end, end_above)")
        .groupBy("sequence")
        .agg(
            collect_list("line").alias("deleted"),
            expr(
                f"sort_array(collect_list(if(end > end_above, {run_struct}, NULL)))"
            ).alias("runs"),
        )
    )
