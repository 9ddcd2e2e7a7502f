"""Hadoop file system operations that Spark's readers and writers do not provide."""

import contextlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "MANIFEST"

_BUFFER_BYTES = 1 << 16


class Files:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file."""
        return self._system.isFile(self._path(path))

    def state(self, pattern: str) -> list[tuple[int, int, int]]:
        """Return the file count, size in bytes and modification time for each match of a path or glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        summaries = [
            (self._system.getContentSummary(status.getPath()), status)
            for status in statuses
        ]
        return [
            (summary.getFileCount(), summary.getLength(), status.getModificationTime())
            for summary, status in summaries
        ]

    def parquet_columns(self, uri: str) -> list[str]:
        """Read the top-level column names from a Parquet file's footer without running a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self._settings, self._path(getattr(self._jvm, "java.net.URI")(uri))
        )
        return [
            field.getName()
            for field in footer.getFileMetaData().getSchema().getFields()
        ]

    def make_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths, relative to ``folder``, that match a glob ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with contextlib.closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a small file atomically. Fails if the file exists, unless ``replace`` is set."""
        with self._staging(posixpath.dirname(path)) as staging_dir:
            self._join([], f"{staging_dir}/draft", text)
            self._move(f"{staging_dir}/draft", path, replace)

    def write_document(
        self,
        path: str,
        lines_df: DataFrame,
        header: str = "",
        separator: str = "",
        footer: str = "",
    ) -> None:
        """Write the single text column of ``lines_df``, in order, to one file, overwriting any existing file.

        Tasks render and write the lines in parallel. The part files are then concatenated as a byte stream between
        ``header`` and ``footer``, with ``separator`` prefixed to every line but the first. The overwrite is atomic, so
        readers see either the previous file or the complete new one.
        """
        with self._staging(posixpath.dirname(path)) as staging_dir:
            lines_df.select(F.concat(F.lit(separator), lines_df[0])).write.text(
                f"{staging_dir}/parts", compression="none"
            )
            self._join(
                self._parts(f"{staging_dir}/parts", "part-*"),
                f"{staging_dir}/draft",
                header,
                len(separator.encode()),
                footer,
            )
            self._move(f"{staging_dir}/draft", path, replace=True)

    def write_documents(self, folder: str, lines_df: DataFrame, suffix: str) -> None:
        """Write one file per ``document`` ID with its ``line`` values ordered by ``line_no``. Each write is atomic.

        Lines are range-partitioned evenly across tasks, which sort and write them. If a document spans several tasks,
        its part files are concatenated afterwards.
        """
        with self._staging(folder) as staging_dir:
            sorted_df = lines_df.repartitionByRange(
                "document", "line_no"
            ).sortWithinPartitions("document", "line_no")
            sorted_df.select("document", "line").write.partitionBy("document").text(
                staging_dir, compression="none"
            )
            for document_dir, parts in itertools.groupby(
                self._parts(staging_dir, "document=*/part-*"), posixpath.dirname
            ):
                staged_file, *other_parts = parts
                if other_parts:
                    self._join(
                        [staged_file, *other_parts],
                        staged_file := f"{document_dir}/draft",
                    )
                self._move(
                    staged_file,
                    f"{folder}/{document_dir.rpartition('=')[2]}{suffix}",
                    replace=True,
                )

    def write_parts(self, folder: str, lines_df: DataFrame) -> None:
        """Write the single text column of ``lines_df`` as part files and list them, in order, in the folder's manifest.

        Replacing the manifest publishes the new output atomically. Previous part files are retained for readers that
        are still using them.
        """
        parts_dir = f"parts-{uuid.uuid4().hex}"
        lines_df.write.text(f"{folder}/{parts_dir}", compression="none")
        entries = [
            f"{parts_dir}/{posixpath.basename(part)}\n"
            for part in self._parts(f"{folder}/{parts_dir}", "part-*")
        ]
        self.write_text(f"{folder}/{MANIFEST}", "".join(entries), replace=True)

    def listed_parts(self, folder: str) -> list[str]:
        """Return the ordered part file paths from the latest :meth:`write_parts` manifest."""
        return [
            f"{folder}/{name}"
            for name in self.read_text(f"{folder}/{MANIFEST}").split()
        ]

    def discard(self, folder: str) -> None:
        """Recursively delete a uniquely named folder that the caller created in this run."""
        self._system.delete(self._path(folder), True)

    @contextlib.contextmanager
    def _staging(self, parent: str) -> Iterator[str]:
        """Yield a unique staging folder next to the destination. It is ignored by Spark readers and deleted on exit."""
        staging_dir = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        finally:
            self.discard(staging_dir)

    def _parts(self, folder: str, pattern: str) -> list[str]:
        """List Spark part files, sorted by folder and then by partition index."""
        parts = [
            posixpath.split(f"{folder}/{part}") for part in self.find(folder, pattern)
        ]
        return [
            posixpath.join(*part)
            for part in sorted(
                parts, key=lambda part: (part[0], int(part[1].split("-")[1]))
            )
        ]

    def _join(
        self,
        parts: Iterable[str],
        path: str,
        header: str = "",
        skip_bytes: int = 0,
        footer: str = "",
    ) -> None:
        """Concatenate ``parts`` into a new file between ``header`` and ``footer``, omitting the first ``skip_bytes``."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with contextlib.closing(self._system.create(self._path(path))) as output_stream:
            output_stream.write(header.encode())
            for part in parts:
                with contextlib.closing(
                    self._system.open(self._path(part))
                ) as input_stream:
                    skip_bytes -= len(input_stream.readNBytes(skip_bytes))
                    copy_bytes(input_stream, output_stream, _BUFFER_BYTES)
            output_stream.write(footer.encode())

    def _move(self, source: str, target: str, replace: bool) -> None:
        source_path, target_path = (
            self._system.makeQualified(self._path(path)) for path in (source, target)
        )
        if not self._system.exists(target_path):
            if not self._system.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target}")
        elif replace:
            # Only Hadoop's FileContext API can overwrite a file atomically. It refuses to replace a folder with a file.
            hadoop_fs = self._jvm.org.apache.hadoop.fs
            rename_options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                target_path.toUri(), self._settings
            )
            file_context.rename(source_path, target_path, rename_options)
        else:
            raise FileExistsError(target)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
