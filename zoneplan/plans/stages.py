"""Checkpointed stages for restartable jobs: each saves its output and is skipped once complete."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from zoneplan.sources import files
from zoneplan.sources.tables import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageRunner:
    """Execute and checkpoint the stages of one run.

    The output folder name includes a hash of ``parameters``, so completed stages are reused only
    by a rerun with identical parameters.
    """

    spark: SparkSession
    prefix: str
    parameters: tuple

    @property
    def digest(self) -> str:
        """A short hash of the parameters that identifies this run."""
        return sha256(repr(self.parameters).encode()).hexdigest()[:12]

    @property
    def folder(self) -> str:
        """The output folder for this run's stages and parameters file."""
        return f"{self.prefix}-{self.digest}"

    def start(self) -> None:
        """Write the run's parameters to a text file in the output folder."""
        text = "".join(f"{parameter!r}\n" for parameter in self.parameters)
        files.write_note(self.spark, f"{self.folder}/parameters.txt", text)

    def stage(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Run the stage ``name`` unless it is already complete, and return its output path."""
        path = f"{self.folder}/{name}"
        if self.is_open(path):
            write_fn(path)
            files.mark_complete(self.spark, path)
        return path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes one Parquet table, if pending, and return the saved table."""
        output_path = self.stage(name, lambda path: overwrite_table(build_fn(), path))
        return self.spark.read.parquet(output_path)

    def is_open(self, path: str) -> bool:
        """Return whether the output at ``path`` is missing or incomplete."""
        is_complete = files.is_complete(self.spark, path)
        log.info("%s %s", "keeping" if is_complete else "building", path)
        return not is_complete
