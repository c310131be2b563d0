"""The seller's accounting books: a snapshot of the source tables with job output layered on top."""

import hashlib
from collections.abc import Callable, Hashable, Sequence
from copy import copy
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, greatest, xxhash64

from cuadre.operators.changes import apply_changes
from cuadre.operators.joins import union_all
from cuadre.operators.lineage import stage
from cuadre.operators.sieves import KeyFilter
from cuadre.session import make_scratch_path, enable_skew_join_optimization
from cuadre.sources.files import Folder
from cuadre.sources.id_ranges import IdRanges, is_clustered_by_range, choose_range_width
from cuadre.sources.output import OutputFolder, Replace, OverwritePartitions, TableWrite
from cuadre.sources.schemas import (
    ERP_TABLES,
    LINE_TABLES_BY_HEADER,
    SOURCE_TABLES,
    SchemaError,
    find_schema_mismatches,
)

_SOURCE_MARKER_KEY = "source"
_ERP_VERSION_KEY = "source_version"
# Feeds may be redelivered at any time. ERP tables must not be replaced once an output folder
# depends on them, because jobs modify their rows and continue their id sequences.
FEED_TABLES = tuple(table for table in SOURCE_TABLES if table not in ERP_TABLES)

_Value = TypeVar("_Value")


class Update(TableWrite):
    """A merge-on-read update of a few columns by `id`, which avoids rewriting a wide table.

    The values are stored in `<table>_updates` and merged into the table on every read, until a
    step rewrites the affected rows. All updates to a table must set the same columns.
    """


class Books:
    """Reads tables from `data_dir` and records changes to them in `out_dir`.

    `data_dir` holds one `<table>.parquet` per source table and is never written to. It may also be
    the output folder of an earlier job, so that jobs and reports can be chained. Without an
    `out_dir`, changes go to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        # Output folders of upstream jobs, newest first, ending with the base snapshot.
        self._layers = [OutputFolder(spark, data_dir)]
        while source_path := self._layers[-1].mark(_SOURCE_MARKER_KEY):
            self._layers.append(OutputFolder(spark, source_path))
        self._snapshot = self._layers[-1].path
        self._output: OutputFolder | None = None
        # Markers that link the output folder to its source path and version.
        self._provenance: dict[str, str] = {}
        self._given: dict[str, DataFrame] = {}
        self._stand_ins: dict[str, DataFrame] = {}
        # Subsets read instead of full tables. Unlike `_stand_ins`, they reflect later updates.
        self._extracts: dict[str, DataFrame] = {}
        # Filter on order ids, set when this view is restricted to a subset of orders.
        self._order_ids: KeyFilter | None = None
        self._remembered: dict[Hashable, object] = {}
        # The parts added to each table by each commit since the books were opened.
        self._commits: list[dict[str, set[str]]] = []
        if out_dir is not None:
            self._output = self._open_output(out_dir)

    def _open_output(self, out_dir: str) -> OutputFolder:
        snapshot = Folder(self.spark, self._snapshot)
        parent_layer = self._layers[0]
        file_stats = [snapshot.stamp(f"{table}.parquet") for table in ERP_TABLES]
        default_width = choose_range_width(
            sum(size for _, size, _ in filter(None, file_stats))
        )
        width = parent_layer.ids_per_range if parent_layer.tables else default_width
        output = OutputFolder(self.spark, out_dir, width)
        if any(output.path == layer.path for layer in self._layers):
            raise ValueError(
                f"{out_dir} is an input of this job; write to another folder"
            )
        version = _digest(file_stats, self._parts(ERP_TABLES))
        self._provenance = {
            _SOURCE_MARKER_KEY: self._layers[0].path,
            _ERP_VERSION_KEY: version,
        }
        if any(
            output.mark(name) not in (None, expected)
            for name, expected in self._provenance.items()
        ):
            raise ValueError(
                f"{out_dir} holds changes to another snapshot; write to a new folder"
            )
        self._layers.insert(0, output)
        return output

    @property
    def output(self) -> OutputFolder:
        """The output folder for this run's tables."""
        if self._output is None:
            self._output = self._open_output(make_scratch_path(self.spark, "books"))
        return self._output

    def __contains__(self, table: str) -> bool:
        return table in SOURCE_TABLES or any(table in layer for layer in self._layers)

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table's current state. Source tables are read with their declared schema."""
        return self._picked(table, lambda df: df)

    def _picked(
        self, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter a table, then merge updates. `filter_fn` must not use columns an `Update` sets."""
        if table not in self:
            raise KeyError(f"the books hold no table {table!r}")
        if table in self._stand_ins:
            return filter_fn(self._stand_ins[table])
        stored_df = (
            self._extracts[table] if table in self._extracts else self._stored(table)
        )
        return self._updated(table, filter_fn(stored_df))

    def read_ranges(self, table: str, ranges: IdRanges | None) -> DataFrame:
        """Return the table's current rows in the given id ranges, or all rows for None."""
        return self._updated(table, self._stored(table, ranges))

    def _updated(self, table: str, df: DataFrame) -> DataFrame:
        if _updates_table_name(table) not in self:
            return df
        # Deduplicating on `id` lets Spark eliminate the join when no updated column is read.
        return apply_changes(
            df, self._stored(_updates_table_name(table)).dropDuplicates(["id"])
        )

    def _stored(self, table: str, ranges: IdRanges | None = None) -> DataFrame:
        layer_dfs = self.pieces(table, ranges)
        if table in SOURCE_TABLES:
            columns = SOURCE_TABLES[table].names
            layer_dfs = [
                df if df.columns == columns else df.select(columns) for df in layer_dfs
            ]
        return reduce(DataFrame.unionByName, layer_dfs)

    def pieces(self, table: str, ranges: IdRanges | None = None) -> list[DataFrame]:
        """Return the rows each layer contributes to a table, oldest first, with all stored columns.

        These are the last full version and the rows written since, each excluding the id ranges
        that a later layer has overwritten.
        """
        if table in self._given:
            return [self._given[table]]
        layer_dfs = []
        conditions = [ranges.hold_id()] if ranges else []

        def prepend_filtered(df: DataFrame) -> None:
            layer_dfs.insert(0, reduce(DataFrame.where, conditions, df))

        for layer in self._layers:
            if skew_table_name(table) in layer:
                prepend_filtered(layer.read(skew_table_name(table)))
            if table in layer:
                prepend_filtered(layer.read_ranges(table, ranges))
            if layer.was_replaced(table):
                return layer_dfs
            if layer.rewritten(table).numbers:
                conditions.append(~layer.rewritten(table).hold_id())
        if table in SOURCE_TABLES:
            prepend_filtered(
                self.spark.read.schema(SOURCE_TABLES[table]).parquet(
                    self._snapshot_path(table)
                )
            )
        return layer_dfs

    def with_lines(
        self, table: str, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `combine(headers, lines)` to orders or moves. It must treat headers independently.

        If `arrange_books` has bucketed the tables, `combine` may be called twice. The first call
        can join and group by header id without a shuffle. The second gets the headers that have
        unbucketed lines: skewed headers, which Spark can still split, and those changed by jobs.
        """
        line_table, join_key = LINE_TABLES_BY_HEADER[table]
        base_layer = next(
            (layer for layer in self._layers if layer.was_replaced(line_table)), None
        )
        is_full_table = line_table not in self._stand_ins | self._extracts
        if not (is_full_table and base_layer and base_layer.is_bucketed(line_table)):
            return combine(self[table], self[line_table])
        headers_df, (bucketed_df, *unbucketed_dfs) = self[table], self.pieces(
            line_table
        )
        unbucketed_ids_df = stage(
            union_all(unbucketed_dfs).select(col(join_key).alias("loose_id")).distinct()
        )
        if unbucketed_ids_df.isEmpty():
            return combine(headers_df, bucketed_df)

        def join_unbucketed_ids(df: DataFrame, column: str, how: str) -> DataFrame:
            return df.join(unbucketed_ids_df, col(column) == col("loose_id"), how)

        if any(
            line_table in layer
            for layer in self._layers[: self._layers.index(base_layer)]
        ):
            unbucketed_dfs.append(
                join_unbucketed_ids(bucketed_df, join_key, "left_semi")
            )
        # As in `skew_join`, hide the headers' partitioning so that Spark can split a skewed join.
        unbucketed_headers_df = join_unbucketed_ids(
            headers_df, "id", "left_semi"
        ).withColumn("id", greatest("id", "id"))
        bucketed_result_df = combine(
            join_unbucketed_ids(headers_df, "id", "left_anti"),
            join_unbucketed_ids(bucketed_df, join_key, "left_anti"),
        )
        return bucketed_result_df.unionByName(
            combine(unbucketed_headers_df, union_all(unbucketed_dfs))
        )

    def ranges_changed_since(self, baseline: "Books", table: str) -> IdRanges | None:
        """Return the id ranges where an ERP table may differ from `baseline`, or None if unknown.

        The ranges can only be determined when these books are layered on top of `baseline`.
        """
        paths = [layer.path for layer in self._layers]
        if baseline._layers[0].path not in paths:
            return None
        newer_layers = self._layers[: paths.index(baseline._layers[0].path)]
        width = self._layers[0].ids_per_range
        range_numbers = frozenset()
        for layer in newer_layers:
            if layer.was_replaced(table) or layer.ids_per_range != width:
                return None
            range_numbers |= layer.rewritten(table).numbers
            for name in {table, _updates_table_name(table)}.intersection(layer.tables):
                range_numbers |= IdRanges.touched_by(layer.read(name), width).numbers
        return IdRanges(width, range_numbers)

    def _snapshot_path(self, table: str) -> str:
        return f"{self._snapshot}/{table}.parquet"

    def work_list(self, name: str) -> DataFrame:
        """Return the rows of the accountants' work list with this name."""
        return self["work_lists"].filter(col("list_name") == name)

    def of_orders(self, order_names_df: DataFrame) -> "Books":
        """Return a view for reading, prefiltered to the given materialized `order_name` values.

        The orders (without notes and transfers) and their lines are materialized once, so repeated
        reads scan neither table again. `KeyFilter` may return false positives, so the job must
        still join the orders to its own rows.
        """
        name_filter = KeyFilter(order_names_df, "order_name")
        filtered_df = self._picked(
            "sale_orders", lambda df: name_filter.narrow(df, "name")
        )
        orders_df = stage(filtered_df.drop("note", "pickings"))
        id_filter = KeyFilter(orders_df)
        view = self._with_stand_ins(
            {"sale_orders": orders_df, "order_lines": self._lines_of(id_filter)}
        )
        view._order_ids = id_filter
        return view

    def about_orders(self, df: DataFrame) -> DataFrame:
        """Prefilter by `order_id` to the orders from `of_orders`. False positives may remain."""
        return self._order_ids.matching(df, "order_id") if self._order_ids else df

    def narrowed_to(self, orders_df: DataFrame) -> "Books":
        """Return a view for several steps, restricted to these materialized orders and their lines.

        The orders reflect links added by the steps, and the lines are rematerialized as needed.
        """
        cache_key = ("lines", id(orders_df), *self._parts(["order_lines"]))
        lines_df = self.once(
            cache_key, lambda full_books: full_books._lines_of(KeyFilter(orders_df))
        )
        view = copy(self)
        view._extracts = {"sale_orders": orders_df, "order_lines": lines_df}
        return view

    def _lines_of(self, order_id_filter: KeyFilter) -> DataFrame:
        return stage(order_id_filter.narrow(self["order_lines"], "order_id"))

    def with_inputs(self, **tables: DataFrame) -> "Books":
        """Return a view with the same output folder that overrides the named feed tables."""
        view = copy(self)
        view._output, view._provenance = self.output, self._provenance
        view._given = view._stand_ins = self._given | tables
        view._remembered, view._order_ids = {}, None
        return view

    def _with_stand_ins(self, overrides: dict[str, DataFrame]) -> "Books":
        view = copy(self)
        view._stand_ins, view._order_ids = self._given | overrides, None
        return view

    def once(self, key: Hashable, compute: Callable[["Books"], _Value]) -> _Value:
        """Run `compute` on the full books and memoize the result by `key` for a run's steps."""
        if key not in self._remembered:
            self._remembered[key] = compute(self._with_stand_ins({}))
        return self._remembered[key]

    def stamp(self, tables: Sequence[str]) -> str:
        """Fingerprint the tables' data files to detect added, modified or removed files."""
        snapshot = Folder(self.spark, self._snapshot)
        paths = [
            self._snapshot_path(t) for t in tables if snapshot.exists(f"{t}.parquet")
        ]
        files_df = self.spark.read.option("recursiveFileLookup", True).load(
            paths, "binaryFile"
        )
        checksum_row = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return _digest(checksum_row[0], self._parts(tables))

    def _parts(self, tables: Sequence[str]) -> list[str]:
        names = [*tables, *map(_updates_table_name, tables)]
        return [
            part
            for layer in self._layers
            for name in names
            for part in layer.parts(name)
        ]

    def check_schemas(self, tables: Sequence[str]) -> None:
        """Raise `SchemaError` unless the snapshot's files have every declared column and type."""
        mismatches = []
        for table in tables:
            if not any(layer.was_replaced(table) for layer in self._layers):
                actual_schema = self.spark.read.parquet(
                    self._snapshot_path(table)
                ).schema
                mismatches += find_schema_mismatches(
                    table, actual_schema, SOURCE_TABLES[table]
                )
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    def rewrite(
        self, table: str, ids_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> OverwritePartitions:
        """Build a write that applies `transform` to only the affected partitions of an ERP table.

        `transform` may only update, delete or insert rows whose `id` is in `ids_df`. Other rows
        may bypass it and be written to their partition without going through its joins.
        """
        ranges = IdRanges.touched_by(ids_df, self.output.ids_per_range)
        id_filter = KeyFilter(ids_df)
        current_df = self.read_ranges(table, ranges)
        changed_df = transform(id_filter.candidates(current_df))
        if id_filter.passes_all:
            return OverwritePartitions(changed_df, ranges=ranges)
        # Merging updates may shuffle the rows, regardless of how they are clustered on disk.
        if _updates_table_name(table) not in self and is_clustered_by_range(
            current_df, ranges.width
        ):
            return OverwritePartitions(
                changed_df, ranges=ranges, in_place=id_filter.others(current_df)
            )
        return OverwritePartitions(
            changed_df.unionByName(id_filter.others(current_df)), ranges=ranges
        )

    def set_fields(self, table: str, changes_df: DataFrame) -> OverwritePartitions:
        """Build a write that updates rows by `id` from `changes_df`, which is read repeatedly."""
        return self.rewrite(table, changes_df, lambda df: apply_changes(df, changes_df))

    def commit(
        self, writes: dict[str, TableWrite], markers: dict[str, str | int] | None = None
    ) -> None:
        """Commit writes to several tables atomically."""
        output, resolved_writes = self.output, {}
        for table, write in writes.items():
            updates_table = _updates_table_name(table)
            if isinstance(write, Update):
                updates_df = write.rows
                if updates_table in self:
                    updates_df = updates_df.unionByName(
                        self._stored(updates_table).join(updates_df, "id", "left_anti")
                    )
                resolved_writes[updates_table] = Replace(updates_df)
            else:
                resolved_writes[table] = write
                if isinstance(write, Replace) and updates_table in self:
                    resolved_writes[updates_table] = Replace(
                        self._stored(updates_table).limit(0)
                    )
                if isinstance(write, OverwritePartitions) and updates_table in self:
                    resolved_writes[updates_table] = Replace(
                        self._stored(updates_table).filter(~write.ranges.hold_id())
                    )
        parts_before = {table: set(output.parts(table)) for table in resolved_writes}
        output.commit(resolved_writes, self._provenance | (markers or {}))
        self._commits.append(
            {
                name: set(output.parts(name)) - old_parts
                for name, old_parts in parts_before.items()
            }
        )

    @property
    def commit_count(self) -> int:
        """The number of commits since these books were opened."""
        return len(self._commits)

    def committed(self, table: str, since: int = 0) -> list[DataFrame]:
        """Return the rows and updates committed to a table since the given `commit_count`."""
        added_parts = {
            name: [
                part
                for commit in self._commits[since:]
                for part in commit.get(name, ())
            ]
            for name in (table, _updates_table_name(table))
        }
        return [
            self.output.read(name, parts)
            for name, parts in added_parts.items()
            if parts
        ]


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _updates_table_name(table: str) -> str:
    return f"{table}_updates"


def skew_table_name(table: str) -> str:
    """Return the name of the table that stores skewed headers' lines outside the buckets."""
    return f"{table}_of_giants"
