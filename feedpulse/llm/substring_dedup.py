"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

1. Rank only the suffixes that start at anchors (`suffix_sampling`), about 1 in 25 for 200-byte
   windows. No duplicate is missed, because equal windows have their anchors at the same offset.
2. Shuffle and sort their rank pairs at increasing offsets (`prefix_doubling`) until each suffix
   is unique or its rank covers its core.
3. Suffixes with the same final rank have matching cores. Compare the few bytes on either side
   (`flanks`) to determine exactly which of their windows are equal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.llm import flanks, parcels
from feedpulse.llm.batches import split_batches
from feedpulse.llm.documents import document_key, text_bytes
from feedpulse.llm.parcels import PACKED_RECORDS_SCHEMA
from feedpulse.llm.prefix_doubling import SUFFIX, count_suffixes, find_shared_cores
from feedpulse.llm.suffix_sampling import (
    MAX_WINDOW,
    MIN_WINDOW,
    concatenate_texts,
    find_anchors,
    seed_length,
)
from feedpulse.llm.workspace import materialize, workspace

_KEY = np.dtype([("doc_id", "<i8"), ("digest", "<i8")])
_SPAN = np.dtype([("key", _KEY), ("start", "<i4"), ("end", "<i4")])

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REPEATS = pa.schema(
    {"key": pa.struct(dict.fromkeys(_KEY.names, pa.int64())), "spans": _SPANS}
)
_CUTS = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": _SPANS, "kept": pa.binary()}
)

_TEXT_BYTES_IN_MEMORY = 8 << 20
_FLANK_BYTES_IN_MEMORY = 16 << 20
_BUCKET_SPANS = 1 << 19


def remove_repeated_strings(
    documents: DataFrame, window: int = 200, suffixes_per_group: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets
    `start` and `end`, and the `kept` bytes, which may end mid-character. All occurrences are
    removed, including overlapping ones and those within one text. Matches never cross documents.

    Null texts are treated as empty, and texts shorter than `window` are unchanged. IDs may be null,
    and duplicate rows count as repeats. Groups larger than `suffixes_per_group` are split. Long
    texts are read in full, other columns are ignored, and empty input returns no rows.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"The window must have from {MIN_WINDOW} to {MAX_WINDOW} bytes"
        )
    spark = documents.sparkSession
    # Identical texts have the same spans removed, so a null ID can safely share another row's key.
    doc_id = col("doc_id").cast("long")
    key = document_key().withField("doc_id", zeroifnull(doc_id))
    key = key.cast(from_arrow_schema(_REPEATS)["key"].dataType)
    texts = documents.select(
        doc_id.alias("doc_id"), key.alias("key"), text_bytes().alias("text")
    )
    with workspace(spark) as ws:
        with workspace(spark) as doubling_ws:
            shared_cores = ws.store(
                find_shared_cores(texts, window, doubling_ws).dropDuplicates(["key"])
            )
        comparator = _FlankComparator(
            window, suffixes_per_group, count_suffixes(shared_cores)
        )
        suffixes = texts.drop("doc_id").join(shared_cores, "key")
        repeats = materialize(comparator.repeats(suffixes), "repeated-strings")
    texts_with_spans = texts.join(repeats, "key", "left").drop("key")
    return texts_with_spans.mapInArrow(_remove_repeated_spans, from_arrow_schema(_CUTS))


@dataclass(frozen=True)
class _FlankComparator:
    """Compares the flanks of `n_suffixes` suffixes in buckets of bounded size.

    Suffixes are bucketed by rank. If more than `group_size` share a rank, each of their windows
    is bucketed by its content instead. Negative bucket IDs group spans by document.
    """

    window: int
    group_size: int
    n_suffixes: int

    def repeats(self, suffixes: DataFrame) -> DataFrame:
        """Return the maximal repeated `spans` per `key`, given its `text` and shared `suffixes`."""
        packed_flanks = suffixes.mapInArrow(self._flanks, PACKED_RECORDS_SCHEMA)
        spans = packed_flanks.groupBy("bucket").applyInArrow(
            lambda bucket: self._matches(bucket), PACKED_RECORDS_SCHEMA
        )
        return spans.groupBy("bucket").applyInArrow(
            _group_repeats_by_document, from_arrow_schema(_REPEATS)
        )

    @property
    def _record(self) -> np.dtype:
        variant_type = f"V{flanks.variant_dtype(self.window).itemsize}"
        return np.dtype([("variant", variant_type), ("key", _KEY), ("anchor", "<i4")])

    @property
    def _records_in_memory(self) -> int:
        return _FLANK_BYTES_IN_MEMORY // self._record.itemsize

    def _flanks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_IN_MEMORY):
            yield from self._flanks_of(batch)

    def _flanks_of(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the distinct variants in a batch, each with one representative suffix.

        Suffixes with equal variants match in all their windows, so their spans are emitted directly.
        """
        text, bounds = concatenate_texts(batch["text"])
        keys = parcels.build_records(
            _KEY, *(field.to_numpy() for field in batch["key"].flatten())
        )
        flank_reader = flanks.FlankReader(text, self.window)
        n_buckets = self.n_suffixes // self._records_in_memory + 1
        windows_per_suffix = self.window // 8

        def emit_records(
            locations: np.ndarray, is_split: bool
        ) -> Iterator[pa.RecordBatch]:
            variants = flank_reader.variants(locations).view(self._record["variant"])
            group_ids, unique_indices, group_sizes = parcels.group_equal_records(
                variants
            )
            rows = locations["row"]
            anchors = locations["anchor"] - bounds[rows]
            spans = (
                rows,
                anchors - locations["most"],
                anchors - locations["least"] + self.window,
            )
            is_repeated = group_sizes[group_ids] > 1
            doc_indices, starts, ends = _merge_spans(
                *(column[is_repeated] for column in spans)
            )
            yield self._span_parcels(keys.take(doc_indices), starts, ends)

            if is_split:
                buckets = parcels.assign_buckets(
                    variants.take(unique_indices), n_buckets * windows_per_suffix
                )
            else:
                is_skewed = locations["copies"][unique_indices] > self.group_size
                skewed = locations.take(unique_indices[is_skewed])
                unique_indices = unique_indices[~is_skewed]
                for skewed_chunk in self._parts(
                    skewed, skewed["most"] - skewed["least"] + 1
                ):
                    yield from emit_records(
                        flanks.explode_windows(skewed_chunk), is_split=True
                    )
                buckets = parcels.assign_buckets(
                    locations["rank"][unique_indices], n_buckets
                )
            fields = (
                variants.take(unique_indices),
                keys.take(rows[unique_indices]),
                anchors[unique_indices],
            )
            yield parcels.pack(parcels.build_records(self._record, *fields), buckets)

        suffix_locations = _locate_suffixes(batch, text, bounds, self.window)
        for chunk in self._parts(
            suffix_locations, np.ones(len(suffix_locations), np.int64)
        ):
            yield from emit_records(chunk, is_split=False)

    def _parts(self, locations: np.ndarray, n_records: np.ndarray) -> list[np.ndarray]:
        chunk_ids = (n_records.cumsum() - n_records) // self._records_in_memory
        return np.split(locations, parcels.run_starts([chunk_ids]))[1:]

    def _matches(self, bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() < 0:
            return bucket
        records = parcels.unpack(bucket["records"], self._record)
        variants = records["variant"].copy().view(flanks.variant_dtype(self.window))
        min_leads, max_leads = flanks.find_repeated_lead_ranges(variants)
        match_indices = np.flatnonzero(max_leads >= 0)
        anchors = records["anchor"][match_indices]
        starts = anchors - max_leads[match_indices]
        ends = anchors - min_leads[match_indices] + self.window
        return pa.table(
            self._span_parcels(records["key"].take(match_indices), starts, ends)
        )

    def _span_parcels(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        buckets = parcels.assign_buckets(keys, self.n_suffixes // _BUCKET_SPANS + 1)
        return parcels.pack(parcels.build_records(_SPAN, keys, starts, ends), ~buckets)


def _locate_suffixes(
    batch: pa.RecordBatch, text: bytes, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Locate a batch's suffixes in the concatenated `text`, dropping those with no window."""
    anchors = find_anchors(text, window, bounds)
    suffixes = parcels.unpack(batch["suffixes"], SUFFIX)
    rows = np.arange(len(batch)).repeat(batch["n_suffixes"].to_numpy())
    index = anchors.positions.searchsorted(bounds)[rows] + suffixes["index"]
    positions = anchors.positions[index]
    first_windows = anchors.first_windows[index]
    last_windows = np.minimum(
        anchors.first_windows[index + 1] - 1, bounds[rows + 1] - window
    )
    core_ends = anchors.positions[index + suffixes["core_seeds"] - 1] + seed_length(
        window
    )
    fields = rows, suffixes["rank"], suffixes["copies"], positions, core_ends
    locations = parcels.build_records(
        flanks.LOCATION_DTYPE,
        *fields,
        positions - last_windows,
        positions - first_windows,
    )
    return locations.compress(first_windows <= last_windows)


def _group_repeats_by_document(bucket: pa.Table) -> pa.Table:
    records = parcels.unpack(bucket["records"], _SPAN)
    group_ids, unique_indices, _ = parcels.group_equal_records(records["key"])
    doc_indices, starts, ends = _merge_spans(
        group_ids, records["start"], records["end"]
    )
    offsets = np.append(parcels.run_starts([doc_indices]), len(doc_indices)).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    keys = [records["key"][name][unique_indices] for name in _KEY.names]
    columns = pa.StructArray.from_arrays(keys, _KEY.names), pa.ListArray.from_arrays(
        offsets, spans
    )
    return pa.table(list(columns), schema=_REPEATS)


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _TEXT_BYTES_IN_MEMORY):
        texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
        n_bytes = list(map(len, texts))
        counts, spans = (
            batch["spans"].value_lengths().fill_null(0),
            batch["spans"].flatten(),
        )
        offsets = np.append(0, np.cumsum(counts)).tolist()
        starts, ends = (field.to_numpy().tolist() for field in spans.flatten())
        for row in np.flatnonzero(counts).tolist():
            text, span_slice = texts[row], slice(offsets[row], offsets[row + 1])
            texts[row] = b"".join(
                text[a:b]
                for a, b in zip([0, *ends[span_slice]], [*starts[span_slice], None])
            )
        columns = [
            batch["doc_id"],
            n_bytes,
            pa.ListArray.from_arrays(offsets, spans),
            texts,
        ]
        yield pa.record_batch(columns, schema=_CUTS)


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans and return their document indices, starts and ends."""
    # Pack the document index into the high bits to merge all documents' spans in a single pass.
    starts, ends = (
        np.sort(doc_indices.astype(np.int64) << 32 | offsets)
        for offsets in (starts, ends)
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_new_span], ends[np.roll(is_new_span, -1)]
    return [starts >> 32, starts.astype(np.int32), ends.astype(np.int32)]
