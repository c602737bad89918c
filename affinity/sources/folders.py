"""Versioned output directories with atomic commits, on any Hadoop-compatible file system."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_FULL, _FOLD = "full", "fold-"
_VERSION_PATTERN = re.compile(r"([0-9]{8})-(.+)")


def generate_run_id() -> str:
    """Generate a unique run ID prefixed with the current UTC timestamp."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class VersionedFolder:
    """A directory of numbered versions, each visible only after its commit marker is written.

    Every write goes to a new subdirectory, so an interrupted run does not affect readers and
    no file is ever deleted. A *full* version supersedes all earlier versions. A named *part*
    appends to them and supersedes only an earlier part of the same name, along with any
    ``name+suffix`` parts, which makes reloads idempotent. A *fold* (compacted version) supersedes
    the range of versions that it merges. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, part: str | None = None) -> AbstractContextManager[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        if part is not None and not re.fullmatch(r"[\w.+-]+", part):
            raise ValueError(f"not usable in a folder name: {part!r}")
        return self._publish(_FULL if part is None else f"part-{part}")

    def publish_fold(self, paths: list[str]) -> AbstractContextManager[str]:
        """Like ``publish``, for a compaction of ``paths``, the most recent ``current`` versions."""
        older_paths = [path for path in self.current() if path < paths[0]]
        return self._publish(
            f"{_FOLD}{_numbers(older_paths[-1]).stop:08d}" if older_paths else _FULL
        )

    def worth_folding(self) -> list[str]:
        """Select recent versions to compact, stopping at one with more writes than their total.

        Large compacted versions are rarely rewritten, so write amplification is logarithmic.
        """
        candidates, n_writes = [], 0
        for path in reversed(self.current()):
            if len(candidates) >= 2 and len(_numbers(path)) > n_writes:
                break
            candidates.insert(0, path)
            n_writes += len(_numbers(path))
        return candidates

    def current(self) -> list[str]:
        """Return the paths of committed versions that are not superseded, oldest first."""
        latest_by_tag: dict[str, str] = {}
        min_covered_version = math.inf
        for name in reversed(self._names()):
            (version, tag), path = (
                _VERSION_PATTERN.fullmatch(name).groups(),
                f"{self.path}/{name}",
            )
            is_superseded = (
                int(version) >= min_covered_version
                or {tag, tag.split("+")[0]} & latest_by_tag.keys()
            )
            if not is_superseded and _exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                latest_by_tag[tag], min_covered_version = path, _numbers(path).start
                if tag == _FULL:
                    break
        return sorted(latest_by_tag.values())

    def has_part(self, part: str) -> bool:
        """Return whether the current versions include a part with this name."""
        return any(path.endswith(f"-part-{part}") for path in self.current())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        current_paths = self.current()
        if not current_paths:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return current_paths[-1]

    @contextmanager
    def _publish(self, tag: str) -> Iterator[str]:
        next_version = 1 + max((int(name[:8]) for name in self._names()), default=0)
        path = f"{self.path}/{next_version:08d}-{tag}"
        yield path
        fs, marker_path = _resolve_hadoop_path(self.spark, f"{path}/{_COMMIT_MARKER}")
        fs.create(marker_path, False).close()

    def _names(self) -> list[str]:
        fs, root = _resolve_hadoop_path(self.spark, self.path)
        statuses = fs.listStatus(root) if fs.exists(root) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if _VERSION_PATTERN.fullmatch(name))


def _numbers(path: str) -> range:
    """Return the range of version numbers that a version directory covers."""
    version, tag = _VERSION_PATTERN.fullmatch(path.rpartition("/")[2]).groups()
    start = (
        1
        if tag == _FULL
        else tag.removeprefix(_FOLD) if tag.startswith(_FOLD) else version
    )
    return range(int(start), int(version) + 1)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)
