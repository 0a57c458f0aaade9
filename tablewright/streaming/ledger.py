"""Exactly-once outputs for ``foreachBatch`` sinks.

A micro-batch writes each of its outputs to a fresh folder, then appends one ledger row
per output (batch id, output name, folder). The ledger rows are the commit: readers see
only folders the ledger lists, so a batch that stops half-way leaves nothing visible, and
a batch replayed after a restart finds its id in the ledger and is skipped.

An upserted table is kept as parts on levels. A commit adds a part with its own rows to level 0,
so it costs what the batch costs. A full level is folded into one part of the next, so a row is
written again once a level, however many commits there are. A run of many commits can add
its parts first and fold them once at its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Parts that a level of an upserted table holds before a commit folds them into one.
FOLD_PARTS = 32


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_ledger"
        self._cache: list | None = None

    def _rows(self) -> list:
        """Committed (batch_id, output, folder) rows, read once and then kept current."""
        if self._cache is None:
            try:
                ledger = self.spark.read.parquet(self.path)
                # One row per output of a committed batch: small by construction.
                self._cache = [tuple(r) for r in ledger.orderBy("batch_id").collect()]
            except Exception as e:  # no ledger yet: nothing committed
                if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                    raise
                self._cache = []
        return self._cache

    def committed(self, batch_id: int) -> bool:
        return any(r[0] == batch_id for r in self._rows())

    def next_batch(self) -> int:
        """An id for a commit that no stream has numbered."""
        return max((r[0] for r in self._rows()), default=-1) + 1

    def folders(self, name: str) -> list[str]:
        return [r[2] for r in self._rows() if r[1] == name]

    def read_latest(self, name: str, schema: StructType) -> DataFrame:
        """The most recently committed snapshot of ``name`` (empty before the first)."""
        folders = self.folders(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folders[-1])

    def read_all(self, name: str, schema: StructType) -> DataFrame:
        """Every committed part of the appended output ``name``."""
        folders = self.folders(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _parts(self, name: str) -> list[tuple[int, str]]:
        """Level and folder of each part, oldest first; a part takes the place of all on lower levels."""
        parts: list[tuple[int, str]] = []
        for _, output, folder in self._rows():
            if output.startswith(f"{name}-level"):
                level = int(output.removeprefix(f"{name}-level"))
                while parts and parts[-1][0] < level:
                    parts.pop()
                parts.append((level, folder))
        return parts

    def read_upserted(self, name: str, schema: StructType, newest: Callable[[DataFrame], DataFrame], below: int | None = None) -> DataFrame:
        """The upserted table ``name``, or its levels ``below`` one: of all rows in the parts, those that ``newest`` keeps."""
        folders = [folder for level, folder in self._parts(name) if below is None or level < below]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*folders)
        return newest(rows) if len(folders) > 1 else rows

    def _free_level(self, name: str) -> int:
        """The lowest level with room for a part; those below are full."""
        level, levels = 0, [level for level, _ in self._parts(name)]
        while levels.count(level) >= FOLD_PARTS:
            level += 1
        return level

    def upsert(self, name: str, rows: DataFrame, schema: StructType,
               newest: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """The output to commit so that the upserted table ``name`` takes in ``rows``."""
        level = self._free_level(name)
        if level:
            rows = self.read_upserted(name, schema, newest, below=level).unionByName(rows)
        return {f"{name}-level{level}": newest(rows)}

    def add_part(self, name: str, folder: str) -> dict[str, str]:
        """The output to commit so that ``name`` takes in the rows in ``folder``, each key once, without folding."""
        return {f"{name}-level0": folder}

    def fold(self, name: str, schema: StructType, newest: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """The output to commit so that the full levels of ``name`` become one part; none if no level is full."""
        level = self._free_level(name)
        return {f"{name}-level{level}": self.read_upserted(name, schema, newest, below=level)} if level else {}

    def commit(self, batch_id: int, outputs: dict[str, DataFrame | str]) -> None:
        """Write every output to a new folder, then record them; skip a committed batch.

        An output given as a path is a folder written before, and is only recorded.
        """
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:8]
        rows = []
        for name, out in outputs.items():
            folder = out
            if not isinstance(out, str):
                folder = f"{self.root}/{name}/b{batch_id:09d}-{attempt}"
                out.write.mode("errorifexists").parquet(folder)
            rows.append((batch_id, name, folder))
        self._record(rows, f"b{batch_id:09d}-{attempt}.parquet")
        self._rows().extend(rows)

    def _record(self, rows: list[tuple[int, str, str]], file: str) -> None:
        """Add a file with these rows to the ledger, without a Spark job for so few; a rename makes it visible at once."""
        table = pa.table(dict(zip(("batch_id", "output", "folder"), map(list, zip(*rows)))))
        pq.write_table(table, buffer := pa.BufferOutputStream())
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        hidden, final = (jvm.org.apache.hadoop.fs.Path(f"{self.path}/{x}") for x in (f"_{file}", file))
        files = final.getFileSystem(conf)
        stream = files.create(hidden, False)
        stream.write(buffer.getvalue().to_pybytes())
        stream.close()
        if not files.rename(hidden, final):
            raise OSError(f"could not record {file} in {self.path}")
