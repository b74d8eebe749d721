"""Appends and replacements that take effect once, however often they are tried.

Batch loads and streams write the same Parquet folder. A stream may deliver a batch
again after a failure, and its driver may die at any moment. So a commit has a name:

1. Its rows are written to a new attempt folder under ``_attempts``, where readers of
   the table don't look.
2. A claim file under ``_commits`` names the attempt that counts. Only one can be
   claimed, and a claimed commit is never computed again.
3. Its files move into the table, replaced ones out of it (to ``_replaced``), and a
   file marks the commit as done. Whoever writes next finishes what a stopped writer
   left half moved.

Nothing is deleted: attempts that weren't claimed and replaced files stay out of sight
until an operator clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import hadoop_path, read_text, write_new


@dataclass(frozen=True)
class CommitLog:
    """The named commits of one table folder, on any file system that Spark writes to."""

    spark: SparkSession
    folder: str

    def _path(self, *parts: str):
        return hadoop_path(self.spark, "/".join([self.folder.rstrip("/"), *parts]))[0]

    def _files(self):
        return hadoop_path(self.spark, self.folder)[1]

    def _names(self, *parts: str) -> list[str]:
        path, files = self._path(*parts), self._files()
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def _write_new(self, text: str, name: str) -> bool:
        return write_new(self.spark, f"{self.folder.rstrip('/')}/_commits/{name}", text)

    def _claim(self, commit: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.folder.rstrip('/')}/_commits/{commit}.claim"))

    def commits(self) -> list[str]:
        """Names of the commits that are done."""
        return [n.removesuffix(".done") for n in self._names("_commits") if n.endswith(".done")]

    def _finish(self, commit: str) -> None:
        claim, files = self._claim(commit), self._files()
        if claim["replaces"]:
            files.mkdirs(self._path("_replaced", commit))
        for name in claim["replaces"]:
            if files.exists(self._path(name)):
                files.rename(self._path(name), self._path("_replaced", commit, name))
        for name in self._names("_attempts", claim["attempt"]):
            target = self._path(f"{commit}-{name}")
            if name.startswith("part-") and not files.rename(self._path("_attempts", claim["attempt"], name), target) and not files.exists(target):
                raise OSError(f"can't move {name} of commit {commit} into the table")
        self._write_new("", f"{commit}.done")

    def finish_claimed(self) -> None:
        """Completes commits whose writer stopped after its claim."""
        names = self._names("_commits")
        for name in names:
            if name.endswith(".claim") and name.replace(".claim", ".done") not in names:
                self._finish(name.removesuffix(".claim"))

    def is_known(self, commit: str) -> bool:
        """Whether the commit took effect; finishes it first if it was claimed."""
        self.finish_claimed()
        return f"{commit}.done" in self._names("_commits")

    def commit(self, rows: DataFrame, commit: str, replaces: Sequence[str] = ()) -> bool:
        """Adds ``rows`` and takes out the table's files named in ``replaces``, once for each commit name.

        Returns whether this call's rows are the ones that count.
        """
        if self.is_known(commit):
            return False
        attempt = f"{commit}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder.rstrip('/')}/_attempts/{attempt}")
        mine = self._write_new(json.dumps({"attempt": attempt, "replaces": list(replaces)}), f"{commit}.claim")
        self._finish(commit)
        return mine
