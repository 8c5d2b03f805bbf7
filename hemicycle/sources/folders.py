"""Directory operations on whichever file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FINGERPRINTED_FILES = 64
_FINGERPRINTED_BYTES = 2**16


@dataclass(frozen=True)
class Folder:
    """A path that results are published to by writing to a staging path and renaming it.

    On file systems with atomic rename, a published folder is either complete or absent, so a
    restarted job only needs to check whether it exists.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        fs, path = self._location
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        fs, path = self._location
        return fs.exists(path)

    def children(self) -> list[Folder]:
        """List entries sorted by name, skipping those Spark ignores (``_`` or ``.`` prefix)."""
        fs, path = self._location
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def create(self) -> None:
        fs, path = self._location
        fs.mkdirs(path)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new staging path inside this folder, hidden from readers and deleted on exit."""
        staging_dir = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            OwnedFolder(staging_dir).remove()

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        target.parent.create()
        fs, path = self._location
        if not fs.rename(path, target._location[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[str], object]) -> OwnedFolder | None:
        """Create this folder with ``write_fn(path)``. Does nothing if it already exists."""
        if self.exists():
            return None
        with self.parent.staging() as staging_dir:
            write_fn(staging_dir.path)
            staging_dir.move_to(self)
        return OwnedFolder(self)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the folder as Parquet. Passing ``schema`` skips schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist yet."""
        fs, path = self._location
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._location
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def fingerprint(self) -> str:
        """Return a path-independent content fingerprint without reading all the data.

        It covers the total size and the trailing bytes of the first files listed. That includes
        all of a short list, or a Parquet file's footer with its row counts and min/max statistics.
        """
        fs, path = self._location
        files, digests = fs.listFiles(path, True), []
        while len(digests) < _FINGERPRINTED_FILES and files.hasNext():
            status = files.next()
            with closing(fs.open(status.getPath())) as stream:
                stream.seek(max(status.getLen() - _FINGERPRINTED_BYTES, 0))
                digests.append(sha256(stream.readAllBytes()).digest())
        n_bytes = fs.getContentSummary(path).getLength()
        return f"{n_bytes}:{sha256(b''.join(sorted(digests))).hexdigest()}"

    @cached_property
    def _location(self) -> tuple[JavaObject, JavaObject]:
        """The Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path


@dataclass(frozen=True)
class OwnedFolder:
    """A folder created by this run. Only these folders can be deleted."""

    folder: Folder

    def remove(self) -> None:
        fs, path = self.folder._location
        fs.delete(path, True)
