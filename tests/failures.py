"""Fault injection helpers that fail a job at a chosen point."""

from unittest import mock

from drainsift.sources.files import Files


class Stop(Exception):
    """The job was stopped on purpose."""


def fail_before_log_write(path_fragment: str):
    """Return a context manager that fails a job just before it writes a log entry with ``path_fragment`` in its path."""
    return _inject_failure(path_fragment, written=False)


def fail_after_log_write(path_fragment: str):
    """Return a context manager that fails a job just after it writes a log entry with ``path_fragment`` in its path."""
    return _inject_failure(path_fragment, written=True)


def _inject_failure(path_fragment: str, written: bool):
    original_write_text = Files.write_text

    def write_or_fail(files, path, text):
        if written or path_fragment not in path:
            original_write_text(files, path, text)
        if path_fragment in path:
            raise Stop("stopped on purpose")

    return mock.patch.object(Files, "write_text", write_or_fail)
