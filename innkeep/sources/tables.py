"""Reading the lodging tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField

from innkeep.operators.admission import ship_package
from innkeep.schema import SCHEMAS, TABLES, WRITTEN

FILES_PER_TASK = 64


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _shape(schema: Iterable[StructField]) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema]


def _file_shape(uri: str) -> list[tuple[str, str]]:
    """Column names and types in the footer of one Parquet file, as Spark reads them."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(_arrow_uri(uri))
    with filesystem.open_input_file(path) as source:
        footer = pq.ParquetFile(source)
        columns = [footer.schema.column(i) for i in range(len(footer.schema))]
        old_times = {c.name for c in columns if c.physical_type == "INT96"}
        return [
            (f.name, "timestamp" if f.name in old_times else _spark_type(f.type).simpleString()) for f in footer.schema_arrow
        ]


def _spark_type(arrow_type: pa.DataType):
    return from_arrow_type(arrow_type.value_type if pa.types.is_dictionary(arrow_type) else arrow_type)


def _arrow_uri(uri: str) -> str:
    """Hadoop writes file:/x and s3a://x where Arrow expects file:///x and s3://x."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        return "file://" + uri[5:]
    return "s3" + uri[3:] if uri.startswith("s3a:") else uri


def stray_files(spark: SparkSession, files: list[str], shapes: list[list[tuple[str, str]]]) -> DataFrame:
    """(file, found): Parquet files whose columns are none of `shapes`.  Tasks read the footers, many files at a time."""
    ship_package()

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f, _file_shape(f)) for f in batch.column("file").to_pylist()]
            stray = [(f, str(shape)) for f, shape in found if shape not in shapes]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in stray], pa.string()) for i in (0, 1)], names=["file", "found"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
    return listed.mapInArrow(check, "file string, found string")


def read_table(spark: SparkSession, base: str, name: str, strict: bool = True) -> DataFrame:
    """Read one table as declared.

    With `strict`, the footer of every file is compared with the declared schema first, and
    any difference in column names, order or types fails the job instead of being coerced.
    A table in the form in which a job writes it (WRITTEN) is read too, with its declared
    columns only.
    """
    path = table_path(base, name)
    declared = SCHEMAS[name]
    if not strict:
        return spark.read.schema(declared).parquet(path)
    sample = spark.read.parquet(path)
    schema = next((s for s in (declared, WRITTEN.get(name, declared)) if _shape(s) == _shape(sample.schema)), None)
    if schema is None:
        raise SchemaMismatch(f"{name}: expected {_shape(declared)}, found {_shape(sample.schema)}")
    files = sample.inputFiles()
    stray = stray_files(spark, files, [_shape(schema)]).first() if len(files) > 1 else None
    if stray:
        raise SchemaMismatch(f"{name}: expected {_shape(schema)}, found {stray.found} in {stray.file}")
    return spark.read.schema(schema).parquet(path).select(*declared.fieldNames())


class Tables(Mapping):
    """Lazily read tables of one folder, by name; each DataFrame is read once."""

    def __init__(self, spark: SparkSession, base: str, strict: bool = True, overrides: dict | None = None):
        self.spark = spark
        self.base = base
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base, name, self.strict)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given DataFrames."""
        merged = {k: v for k, v in self._frames.items()}
        merged.update(frames)
        return Tables(self.spark, self.base, self.strict, merged)


def load(spark: SparkSession, base: str, strict: bool = True) -> Tables:
    return Tables(spark, base, strict)


def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
    """Tables backed by in-memory DataFrames (tests, streaming micro-batches)."""
    return Tables(spark, "", False, dict(frames))


def names(tables: Iterable[str] | None = None) -> list[str]:
    return list(tables or TABLES)
