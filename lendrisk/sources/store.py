"""Versioned storage for job outputs.

Overwriting an output never modifies existing files. Each write goes to a new version directory, such as
``borrowers/v000002``, and is committed with a marker file; readers use the latest committed version. A job
that fails mid-write therefore leaves the previous version readable, and no output is ever deleted.

The marker contains a signature of the inputs and settings that produced the output, which lets a
restarted job distinguish completed outputs from missing, partial or stale ones.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendrisk import __version__
from lendrisk.runtime import run_in_parallel, get_shared_dir, create_small_df
from lendrisk.sources import csv_files, filesystem

COMPLETION_MARKER = "_COMPLETE"
# Stores a recent version number, so the latest version can be found without a directory listing.
_LATEST_POINTER = "_LATEST"
_VERSION_PATTERN = re.compile(r"v(\d+)")


def _digest(*values: Any) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/lendrisk/{spark.sparkContext.applicationId}"


@dataclass(frozen=True)
class Store:
    """Named, versioned outputs under ``root``. Each output supports only one writer at a time."""

    spark: SparkSession
    root: str
    resume: bool = True
    signature: str = ""

    @classmethod
    def open(cls, spark: SparkSession, root_dir: str | None = None) -> Store:
        """Open a store at ``root_dir``, defaulting to a new directory under the cluster's shared directory."""
        return cls(
            spark,
            str(
                root_dir or f"{_get_application_dir(spark)}/run-{uuid.uuid4().hex}"
            ).rstrip("/"),
        )

    @classmethod
    def for_models(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None,
        *,
        retrain: bool = False,
    ) -> Store:
        """Open a store at ``model_dir``, defaulting to this application's model directory for ``data_dir``.

        The default lets a scoring job find the models a training job has just saved. Training jobs pass
        ``retrain`` so that they resume only when ``model_dir`` is given explicitly.
        """
        if model_dir:
            return cls.open(spark, model_dir)
        return cls(
            spark,
            f"{_get_application_dir(spark)}/models-{_digest(str(data_dir))}",
            resume=not retrain,
        )

    def signed(self, signature: str) -> Store:
        return replace(self, signature=signature)

    def derived_from(self, *inputs: Any) -> Store:
        """Return a copy of this store whose signature is a hash of the package version and ``inputs``."""
        return self.signed(_digest(__version__, *inputs))

    def is_done(self, *names: str) -> bool:
        """Return whether all named outputs are committed and match this store's signature."""
        if not (self.resume and self.signature):
            return False
        return all(
            self.exists(name) and self.signature_of(name) == self.signature
            for name in names
        )

    def signature_of(self, name: str) -> str:
        """Return the current version's signature, or its unique path if it has no signature."""
        version_dir = self.current(name)
        return (
            filesystem.read_text(self.spark, f"{version_dir}/{COMPLETION_MARKER}")
            or version_dir
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> Iterator[str]:
        """Yield the directories of committed versions, newest first."""
        for version in range(self._last_number(name), 0, -1):
            version_dir = self._folder(name, version)
            if filesystem.exists(self.spark, f"{version_dir}/{COMPLETION_MARKER}"):
                yield version_dir

    def exists(self, name: str) -> bool:
        return any(self.versions(name))

    def current(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        for version_dir in self.versions(name):
            return version_dir
        raise FileNotFoundError(f"{self.path(name)} holds no complete output")

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory and commit it only if the block succeeds."""
        version = self._last_number(name) + 1
        version_dir = self._folder(name, version)
        yield version_dir
        filesystem.write_text(
            self.spark, f"{version_dir}/{COMPLETION_MARKER}", self.signature
        )
        if version > 1:
            filesystem.replace_text(
                self.spark, self.path(f"{name}/{_LATEST_POINTER}"), str(version)
            )

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write a new Parquet version and read it back. If ``check`` raises, the previous version stays current."""
        with self.new_version(name) as version_dir:
            df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
            stored_df = self._read_parquet(version_dir, df.schema)
            if check:
                check(stored_df)
        return stored_df

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        version_dir = self.current(name)
        return (
            self._read_parquet(version_dir, schema)
            if schema
            else self.spark.read.parquet(version_dir)
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.read(name, schema)
            if self.exists(name)
            else create_small_df(self.spark, [], schema.toDDL())
        )

    def write_reports(
        self, reports: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute independent reports in parallel, write them under ``reports/`` and read them back.

        If the store has a signature, up-to-date reports are reused.
        """

        def get_or_write(name: str) -> DataFrame:
            output = f"reports/{name}"
            return (
                self.read(output)
                if self.is_done(output)
                else self.write(output, reports[name]())
            )

        return dict(
            zip(
                reports,
                run_in_parallel(
                    self.spark, *(partial(get_or_write, name) for name in reports)
                ),
            )
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version as CSV files with headers and read it back."""
        with self.new_version(name) as version_dir:
            csv_files.write_csv(df, version_dir)
        return csv_files.read_csv(self.spark, version_dir, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        return csv_files.read_csv(self.spark, self.current(name), schema)

    def write_extract(self, name: str, report_df: DataFrame) -> DataFrame:
        """Publish a small report as a single file, ``<name>.csv``, so that dashboards have a stable path.

        Returns the published file as a DataFrame. If the store has a signature, an up-to-date report is reused.
        """
        if not self.is_done(name):
            self.write_csv(name, report_df.coalesce(1))
        version_dir = self.current(name)
        csv_path = self.path(f"{name}.csv")
        (part_file,) = (
            file
            for file in filesystem.list_names(self.spark, version_dir)
            if file.endswith(".csv")
        )
        filesystem.replace_text(
            self.spark,
            csv_path,
            filesystem.read_text(self.spark, f"{version_dir}/{part_file}"),
        )
        return csv_files.read_csv(self.spark, csv_path, report_df.schema)

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        with self.new_version(name) as version_dir:
            filesystem.write_text(
                self.spark, f"{version_dir}/values.json", json.dumps(document, indent=2)
            )

    def read_json(self, name: str) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.current(name)}/values.json")
        )

    def _last_number(self, name: str) -> int:
        """Return the highest version number, committed or not, or 0 if there are no versions."""
        if (version := self._pointed_to(name)) is None:
            matches = map(
                _VERSION_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.path(name)),
            )
            return max((int(match[1]) for match in matches if match), default=0)
        while filesystem.exists(self.spark, self._folder(name, version + 1)):
            version += 1
        return version

    def _pointed_to(self, name: str) -> int | None:
        pointer = self.path(f"{name}/{_LATEST_POINTER}")
        try:
            return (
                int(filesystem.read_text(self.spark, pointer))
                if filesystem.exists(self.spark, pointer)
                else None
            )
        except Py4JJavaError:
            # A running stream was replacing the pointer. It is only a hint, so the caller can fall back to listing.
            return None

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version:06d}"

    def _read_parquet(self, path: str, schema: StructType) -> DataFrame:
        # Spark moves partition columns to the end; the select restores the schema's column order.
        df = self.spark.read.schema(schema).parquet(path)
        return df if df.columns == schema.names else df.select(*schema.names)


def materialize(df: DataFrame) -> DataFrame:
    """Write an expensive DataFrame to Parquet in the shared directory, for reuse by multiple columnar scans."""
    return Store.open(df.sparkSession).write("scratch", df)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block. Unlike a cache, the data survives executor loss."""
    spark = df.sparkSession
    with filesystem.working_folder(spark, _get_application_dir(spark)) as temp_dir:
        df.write.parquet(f"{temp_dir}/table")
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/table")
