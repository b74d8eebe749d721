"""Scans of raw document collections (one folder or file per collection)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.files import hadoop_path
from starloom.sources.schemas import COLLECTIONS


def prune_schema(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The part of ``schema`` that the dotted ``paths`` reach, in schema order.

    ``stays.room_name`` keeps field ``room_name`` of the structs in array
    ``stays``. Reading with the pruned schema makes the scan skip every other
    column and nested field, which Spark does not do by itself for fields used
    under an explode.
    """
    wanted: dict[str, list[str]] = {}
    for p in paths:
        head, _, rest = p.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for f in schema.fields:
        if f.name not in wanted:
            continue
        rest = wanted[f.name]
        dtype = f.dataType
        if rest and isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            dtype = T.ArrayType(prune_schema(dtype.elementType, rest), dtype.containsNull)
        elif rest and isinstance(dtype, T.StructType):
            dtype = prune_schema(dtype, rest)
        fields.append(T.StructField(f.name, dtype, f.nullable))
    return T.StructType(fields)


def scan_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one collection with a declared schema, returning every document unchanged.

    No inference pass runs: fields missing from a document read as null and extra
    fields are ignored. Text keeps its exact bytes. Column pruning and filters
    applied later reach the scan.
    """
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


@dataclass(frozen=True)
class SourceCatalog:
    """Where the nine collections live: ``{root}/{name}.{suffix}`` in one format.

    ``suffix`` defaults to the format name; pass ``suffix=""`` for plain folders
    named after the collection.
    """

    root: str
    fmt: str = "parquet"
    suffix: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(COLLECTIONS))

    def path(self, name: str) -> str:
        ext = self.fmt if self.suffix is None else self.suffix
        base = f"{self.root.rstrip('/')}/{name}"
        return f"{base}.{ext}" if ext else base

    def read(self, spark: SparkSession, name: str, paths: list[str] | None = None) -> DataFrame:
        """The collection with its declared schema, or only the dotted ``paths`` of it."""
        schema = self.schemas[name] if paths is None else prune_schema(self.schemas[name], paths)
        return scan_documents(spark, self.path(name), schema, self.fmt, self.options)

    def read_stream(self, spark: SparkSession, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The collection as a stream of arriving files.

        File streams watch folders: a collection's own one, or, if it is stored as a
        single file, the parent folder with a file-name filter.
        """
        reader = spark.readStream.format(self.fmt).schema(self.schemas[name]).options(**self.options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        path = self.path(name)
        ext = self.fmt if self.suffix is None else self.suffix
        named, files = hadoop_path(spark, path)
        if ext and not (files.exists(named) and files.getFileStatus(named).isDirectory()):
            folder, _, leaf = path.rpartition("/")
            return reader.option("pathGlobFilter", leaf).load(folder)
        return reader.load(path)
